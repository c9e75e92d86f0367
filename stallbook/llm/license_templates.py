"""Names and text templates for licence detection."""

# Maps licence names to labels. A name matches wherever its words appear consecutively.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, template) pairs for the standard notices and opening clauses of public licences. Matching
# is approximate, but every phrase in square brackets must appear verbatim.
TEMPLATES = (
    ("agpl", "licensed under the GNU [Affero General Public License]"),
    (
        "agpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms "
        "of the GNU [Affero General Public License] as published by the Free Software Foundation",
    ),
    ("agpl", "[SPDX-License-Identifier: AGPL]"),
    ("apache", "Licensed under the [Apache License], Version 2.0"),
    (
        "apache",
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.[apache.org/licenses]/LICENSE-2.0",
    ),
    ("apache", "[SPDX-License-Identifier: Apache]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "released under the [BSD License]"),
    ("bsd", "[SPDX-License-Identifier: BSD]"),
    ("cc-by", "Licensed under [CC BY] 4.0"),
    (
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    (
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    ("cc-by-nc-nd", "Licensed under [CC BY-NC-ND] 4.0"),
    ("cc-by-nc-sa", "Licensed under [CC BY-NC-SA] 4.0"),
    ("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    (
        "cc-by-nd",
        "licensed under a [Creative Commons Attribution-NoDerivatives] 4.0 International License",
    ),
    ("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    (
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    ("cc0", "[CC0] 1.0 Universal Public Domain Dedication"),
    ("gpl", "licensed under the [GNU General Public License], version"),
    (
        "gpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms "
        "of the [GNU General Public] License as published by the Free Software Foundation",
    ),
    ("gpl", "[SPDX-License-Identifier: GPL]"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software [for any purpose with or "
        "without fee] is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    ("lgpl", "licensed under the GNU [Lesser General Public License]"),
    (
        "lgpl",
        "This library is [free software]; you can redistribute it and/or modify it under the terms "
        "of the GNU [Lesser General Public License] as published by the Free Software Foundation",
    ),
    ("lgpl", "[SPDX-License-Identifier: LGPL]"),
    ("mit", "Released under the [MIT License]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0",
    ),
    ("mpl", "[SPDX-License-Identifier: MPL]"),
    ("proprietary", "[All rights reserved]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
