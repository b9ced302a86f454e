"""Text templates for common licences: permission grants, file headers and licence names."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at
"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.
"""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
# Identifier, name and version of the GNU licences.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
# Short and long names of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# (licence identifier, template text) pairs. A licence can have multiple templates.
TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", _MOZILLA),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("Unlicense", _UNLICENSE),
    *(
        (license_id, _GNU_HEADER.format(name=name, version=version))
        for license_id, name, version in _GNU
    ),
    *((license_id, f"{name}, version {version}") for license_id, name, version in _GNU),
    *(
        (f"CC-{short_name}-4.0", f"CC {short_name} 4.0")
        for short_name, _ in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{short_name}-4.0", f"Creative Commons {long_name} 4.0")
        for short_name, long_name in _CREATIVE_COMMONS
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("All-Rights-Reserved", "All rights reserved"),
)
