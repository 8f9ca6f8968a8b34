"""Notice templates for each license family."""

# Phrases stating that a named license applies.
GRANT_TEMPLATES = [
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
    "Content is available under {}",
]

# Common names for each license family.
LICENSE_NAMES = {
    "AGPL": [
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
        "AGPLv3",
    ],
    "Apache": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD": ["the BSD License", "the BSD 2-Clause License", "the 3-Clause BSD License"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL": ["the GNU General Public License, version 2", "the GNU GPL", "GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL": [
        "the GNU Lesser General Public License, version 2.1",
        "the GNU LGPL",
        "LGPLv3",
    ],
    "MIT": ["the MIT License"],
    "MPL": ["the Mozilla Public License, version 2.0", "MPL 2.0"],
    "public-domain": ["CC0 1.0 Universal", "the Unlicense"],
}

# SPDX identifiers, opening sentences and standard notices of the licenses.
NOTICES = {
    "AGPL": [
        "SPDX-License-Identifier: AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "Apache": [
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "GPL": [
        "SPDX-License-Identifier: GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "ISC": [
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ],
    "LGPL": [
        "SPDX-License-Identifier: LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "MIT": [
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL": [
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
    "public-domain": [
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ],
}

# Hard negatives: sentences with similar vocabulary that grant none of these licenses.
OTHER_LICENSE_NAMES = [
    "the Example License, version 2.0",
    "the Acme Public License",
    "a commercial license",
    "a separate agreement",
]
HARD_NEGATIVES = [
    "The general public is invited to the international conference",
    "Researchers at MIT released a study of the effects of work on health",
    "The Apache helicopter was released from service",
    "The gnu is a large antelope, and the lesser kudu a smaller one",
    "You need a license to drive, and a permit to park",
    "All seats are reserved, and all passengers have the same rights",
    "Version 2.0 of this software is available free of charge",
    "The House of Commons debated the creative industries",
    "Copy the source file and modify the code for any purpose",
    "The domain was registered by a public foundation",
    "Permission was granted under the terms of the contract",
    *[grant.format(name) for grant in GRANT_TEMPLATES for name in OTHER_LICENSE_NAMES],
]

TEMPLATES = {
    family: [
        grant.format(name)
        for grant in GRANT_TEMPLATES
        for name in LICENSE_NAMES.get(family, [])
    ]
    + NOTICES.get(family, [])
    for family in LICENSE_NAMES | NOTICES
}
