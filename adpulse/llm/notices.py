"""Wording of usual licence notices, headers and permission texts by SPDX identifier."""

from __future__ import annotations

_GNU = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
        "any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.")
_IDS = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
        "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
        "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only",
        "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib")

TEXTS = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be "
                            "used to endorse or promote products derived from this software without specific prior "
                            "written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0-or-later", _GNU.format("", "2").replace("  ", " ")),
    ("GPL-3.0-or-later", _GNU.format("", "3").replace("  ", " ")),
    ("AGPL-3.0-or-later", _GNU.format("Affero", "3")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser", "3")),
    *((name, f"SPDX-License-Identifier: {name}") for name in _IDS),
)
