"""Notice templates for common licenses, keyed by SPDX identifier."""

# Standard license texts and notices, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Template parameters: kind and version for GNU licenses, conditions for Creative Commons licenses.
_GNU_FAMILY = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_CREATIVE_COMMONS_FAMILY = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (_APACHE, "under the Apache License, Version 2.0"),
    "BSD-2-Clause": (_BSD, "under the BSD 2-Clause License"),
    "BSD-3-Clause": (f"{_BSD} {_BSD_THIRD_CLAUSE}", "under the BSD 3-Clause License"),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "ISC": (_ISC, "under the ISC License"),
    "LicenseRef-Proprietary": ("All rights reserved.",),
    "MIT": (_MIT, "under the MIT License"),
    "MPL-2.0": (_MPL,),
    "Unlicense": (_UNLICENSE,),
    **{
        spdx_id: (
            _GNU.format(kind=kind, version=version),
            f"under the GNU {kind} Public License, version {version}",
        )
        for spdx_id, (kind, version) in _GNU_FAMILY.items()
    },
    **{
        f"CC-{abbreviation}-4.0": (
            f"under CC {abbreviation} 4.0",
            f"Creative Commons {conditions} 4.0 International License",
        )
        for abbreviation, conditions in _CREATIVE_COMMONS_FAMILY.items()
    },
}
