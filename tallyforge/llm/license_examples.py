"""License families, their templates, and synthetic labelled paragraphs for training the license classifier."""

import random
from collections.abc import Iterator

NO_LICENSE, UNKNOWN = "none", "unknown"

# Common license names by family. The "unknown" entries represent all licenses outside the listed families.
LICENSE_NAMES = {
    "MIT": (
        "the MIT License",
        "the MIT license (Expat)",
        "MIT",
        "an MIT-style license",
    ),
    "Apache": (
        "the Apache License, Version 2.0",
        "Apache-2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "a BSD-style license",
        "the BSD license",
        "BSD",
    ),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
        "the Mozilla Public License Version 1.1",
        "the MPL",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0-or-later",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the Affero GPL, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC-BY-3.0",
        "a Creative Commons Attribution 4.0 International License",
        "CC BY",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC-BY-SA-3.0",
        "a Creative Commons Attribution-ShareAlike License",
        "CC BY-SA",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC-BY-ND-3.0",
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC-BY-NC-3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": (
        "CC0",
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
    ),
    UNKNOWN: (
        "the Eclipse Public License 2.0",
        "the Artistic License",
        "the Boost Software License, Version 1.0",
        "the zlib license",
        "the Open Database License",
        "the SIL Open Font License, Version 1.1",
        "the European Union Public Licence",
        "the GNU Free Documentation License",
        "the ISC license",
        "a custom license",
        "CDDL-1.0",
        "EPL-2.0",
    ),
}
# Excerpts from standard license texts and notices that identify a family without an explicit license name.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "Dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
        "Tous droits réservés.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
    ),
}
# Generic phrases that indicate a license statement, regardless of family.
GENERIC_WORDING = ("licensed under", "license", "licence", "under the terms")

TEMPLATES = {
    family: (*LICENSE_NAMES.get(family, ()), *LICENSE_PASSAGES.get(family, ()))
    for family in LICENSE_NAMES | LICENSE_PASSAGES
}
TEMPLATES[UNKNOWN] = GENERIC_WORDING

_STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}; see the LICENSE file for details.",
    "This work is licensed under {}.",
    "This project is made available under the terms of {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    'Licensed under {} (the "License"); you may not use this file except in compliance with the License.',
)
_IMAGE_CREDIT_TEMPLATE = "Image: Example Archive ({})"
_COPYRIGHT_NOTICES = (
    "Copyright (c) 2021 The Authors.",
    "© 2009 Example Press. All rights reserved.",
)
# Non-license sentences. Most are hard negatives that share vocabulary with license statements.
_PROSE = (
    "She studied physics at MIT before joining a small firm.",
    "Researchers from MIT released a new version of the robot.",
    "The Apache lived across the plains and mountains of the south-west.",
    "Restart the Apache server after you modify this file.",
    "Version 2.0 of the program was released under pressure from customers.",
    "He lost his driving license and had to walk to work.",
    "The restaurant is licensed to sell wine until midnight.",
    "The museum opens to the general public on Sundays, free of charge.",
    "All seats are reserved, and members have the same voting rights.",
    "The House of Commons debated support for creative work.",
    "Permission to build was granted after a long inquiry.",
    "The engine of 125 cc is made by a firm in Turin.",
    "Mozilla shipped version 3.0 of its browser that summer.",
    "The shell runs on Linux and BSD with the GNU tools.",
    "Food was distributed under the bridge, with or without permission.",
    "The attribution of the painting is in doubt, and a copy hangs in the library.",
    "Under the terms of the treaty, the domain passed into public hands.",
    "Copyright law differs between countries, and its source is often unclear.",
    "Which license to choose is a question for any software project.",
    "The following conditions are common in winter and may apply to all roads.",
    "Our documentation explains how to use the source code and where to obtain help.",
    "The report, written without prior notice, was kept confidential for 4 years.",
)
_EXAMPLES_PER_FAMILY = 120


def _generate_license_name(rng: random.Random) -> str:
    owner = "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))
    return f"the {owner.title()} {rng.choice(('Public ', 'Software ', 'Open Source ', 'General ', ''))}License"


def generate_labelled_paragraphs(seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield synthetic (family, paragraph) examples: license text with or without prose, and prose-only negatives."""
    rng = random.Random(seed)
    for family in TEMPLATES:
        statements = [
            template.format(name)
            for template in _STATEMENT_TEMPLATES
            for name in LICENSE_NAMES.get(family, ())
        ]
        statements += [
            _IMAGE_CREDIT_TEMPLATE.format(name)
            for name in LICENSE_NAMES.get(family, ())
            if name.startswith("CC")
        ] * 3
        statements += LICENSE_PASSAGES.get(family, ()) * 6
        if family == UNKNOWN:
            # Each generated name occurs once, so the holdout set includes licenses not seen during training.
            statements += [
                template.format(_generate_license_name(rng))
                for template in _STATEMENT_TEMPLATES * 20
            ]
        for i in range(max(_EXAMPLES_PER_FAMILY, len(statements))):
            copyright_notices = rng.sample(_COPYRIGHT_NOTICES, rng.choice((0, 0, 1)))
            prose = rng.sample(_PROSE, rng.choice((0, 0, 2)))
            sentences = [statements[i % len(statements)], *copyright_notices, *prose]
            yield family, " ".join(rng.sample(sentences, len(sentences)))
    for _ in range(4 * _EXAMPLES_PER_FAMILY):
        words = " ".join(rng.sample(_PROSE, rng.choice((1, 1, 2, 5)))).split()
        yield NO_LICENSE, " ".join(words[: rng.choice((2, 5, len(words), len(words)))])
