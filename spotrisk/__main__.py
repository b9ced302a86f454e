from spotrisk.cli import main

main()
