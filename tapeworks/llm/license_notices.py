"""Names and notice texts of common license families, used to train the classifier and confirm its predictions."""

UNKNOWN = "unknown"

# Published names and short identifiers of the licenses in each family.
LICENSE_NAMES = {
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "MIT": (
        "MIT License",
        "MIT Licence",
        "Expat License",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "The Unlicense"),
}

# Sentence templates with a placeholder for any license name.
PHRASE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}, version 2.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {} 4.0 International License.",
    "Distributed under the terms of the {}; see the LICENSE file for details.",
    "The text is available under the {}; additional terms may apply.",
)

# Excerpts from the standard license notices.
NOTICES = {
    "Apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    **{
        family: (
            f"This is free software: you can redistribute it and/or modify it under the terms of the {names[0]}",
        )
        for family, names in LICENSE_NAMES.items()
        if family.endswith("GPL")
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain.",
        "Dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Sentences that resemble a license notice but belong to none of the families above.
HARD_NEGATIVES = (
    *(
        phrase.format(name)
        for phrase in PHRASE_TEMPLATES
        for name in ("house rules", "Example Public License")
    ),
    "You need a license to drive on a public road.",
    "The general public has the right to a copy of the file.",
    "All seats are reserved, and human rights apply to all.",
    "Apache is the name of a people and of a web server.",
    "She studied at MIT and now works on free software at Mozilla.",
    "Das ist mit der Zeit nicht besser geworden.",
    "The gnu is an antelope, and the commons are a creative place.",
    "By using this site you agree to the terms and conditions.",
    "Version 2.0 was released by the publisher, with a cc to the library.",
)


def templates() -> dict[str, tuple[str, ...]]:
    """Return each family's reference texts. A paragraph must approximately contain one to be confirmed."""
    return {
        family: LICENSE_NAMES.get(family, ()) + NOTICES.get(family, ())
        for family in LICENSE_NAMES | NOTICES
    }


def labelled_texts() -> list[tuple[str, str]]:
    """Return ``(family, text)`` training examples for every name and phrase combination, notice and hard negative."""
    name_examples = [
        (family, phrase.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for phrase in PHRASE_TEMPLATES
    ]
    notice_examples = [
        (family, text)
        for family, texts in NOTICES.items()
        for text in texts
        for _ in PHRASE_TEMPLATES
    ]
    return [
        *name_examples,
        *notice_examples,
        *((UNKNOWN, text) for text in HARD_NEGATIVES for _ in range(4)),
    ]
