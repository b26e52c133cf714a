"""Notices by which texts state their licence, per licence family.

Short statements, and the sentences that the licences themselves ask to be
reproduced. Titles and SPDX tags count only where they stand alone.
"""

LICENCE_TEXTS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}

_SPDX = {
    "Apache-2.0": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-3.0", "CC-BY-4.0"),
    "CC-BY-NC": ("CC-BY-NC-3.0", "CC-BY-NC-4.0"),
    "CC-BY-SA": ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    "GPL": tuple(f"GPL-{v}{kind}" for v in ("2.0", "3.0") for kind in ("", "-only", "-or-later")),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
}

_TITLES = {
    "Apache-2.0": ("Apache License", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "The BSD License"),
    "CC-BY": ("Creative Commons Attribution 4.0 International", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial 4.0 International", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike 4.0 International", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "GPL": ("GNU General Public License", "GNU General Public License, version 2", "GNU General Public License, version 3"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "MPL": ("Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}

LICENCE_TITLES: dict[str, tuple[str, ...]] = {
    family: titles + tuple(f"{tag}: {name}" for name in _SPDX[family] for tag in ("SPDX-License-Identifier", "License"))
    for family, titles in _TITLES.items()
}

# Words of a known notice that a passage must repeat to state the licence.
NAMING_WORDS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("apache", "2"),
    "BSD": ("bsd",),
    "CC-BY": ("cc", "by", "creative", "attribution"),
    "CC-BY-NC": ("cc", "nc", "creative", "noncommercial"),
    "CC-BY-SA": ("cc", "sa", "creative", "sharealike"),
    "GPL": ("gnu",),
    "MIT": ("mit",),
    "MPL": ("mozilla",),
}

# Words that tell a similar licence; a passage with one of them states another licence.
FOREIGN_WORDS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (),
    "BSD": (),
    "CC-BY": ("nc", "nd", "sa", "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "sharealike", "alike"),
    "CC-BY-NC": ("nd", "sa", "noderivatives", "noderivs", "derivatives", "sharealike", "alike"),
    "CC-BY-SA": ("nc", "nd", "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives"),
    "GPL": ("lesser", "affero", "lgpl", "agpl"),
    "MIT": (),
    "MPL": (),
}
