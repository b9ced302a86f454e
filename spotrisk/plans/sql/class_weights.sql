SELECT region, settlement_date, is_spike,
       if(is_spike = 1, sum(1 - is_spike) OVER () / sum(is_spike) OVER (), 1)::DOUBLE AS weight
FROM ({live_rows})
WHERE is_train
