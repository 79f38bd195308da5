"""License detection templates: each family's common names and sentences from its standard notice."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family whose `names` and `notices` serve as both training data and matching templates."""

    names: tuple[str, ...]
    notices: tuple[str, ...]


# Family for notices that only reserve rights. Many notices reserve rights and then go on to grant a license.
PROPRIETARY = "proprietary"
RIGHTS_RESERVED_NOTICE = "All rights reserved."

# Notices use the standard wording that each license's publisher asks authors to attach to a work.
FAMILIES = {
    "Apache": LicenseFamily(
        (
            "the Apache License, Version 2.0",
            "the Apache License",
            "Apache-2.0",
            "the Apache Software License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    "MIT": LicenseFamily(
        ("the MIT License", "MIT License", "the Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "the BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "the 3-Clause BSD License",
            "a BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "the GNU General Public License",
            "the GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPL v3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation.",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "the GNU Lesser General Public License",
            "the GNU Library General Public License",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation.",
        ),
    ),
    "AGPL": LicenseFamily(
        ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation.",
        ),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "MPL-2.0", "MPL-1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "CC BY",
            "a Creative Commons Attribution 4.0 International License",
        ),
        ("Creative Commons Attribution License",),
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA 4.0",
            "CC BY-SA",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
        ("Creative Commons Attribution-ShareAlike",),
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC 4.0",
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ),
        ("Creative Commons Attribution-NonCommercial",),
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND 4.0",
            "CC BY-ND",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
        ("Creative Commons Attribution-NoDerivatives",),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "the CC0 Public Domain Dedication", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        ("a proprietary license",),
        (
            RIGHTS_RESERVED_NOTICE,
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
    ),
}

# Templates for license statements, and optional version suffixes for the license name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is available under {}; see the LICENSE file for details.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Copyright (c) 2020 the authors. Published under {}.",
)
VERSIONS = ("", "", "", ", version 2", ", version 3", " or later")

# Training examples for the unknown class: licenses outside FAMILIES, and ordinary sentences with license vocabulary.
OTHER_LICENSES = (
    "the Eclipse Public License",
    "the Artistic License 2.0",
    "the European Union Public License",
    "the Open Font License 1.1",
    "the zlib License",
    "the Open Government License 3.0",
    "the license of the original work",
)
HARD_NEGATIVES = (
    "You need a driver's license to rent the car.",
    "The museum is open to the general public, free of charge.",
    "She studied at MIT and at a public library.",
    "The Apache web server runs on GNU and BSD systems, version 2.0 or later.",
    "All seats are reserved, and human rights matter to all.",
    "The creative work of the House of Commons is published by the press.",
)
