"""Text templates used to detect well-known licenses."""

from __future__ import annotations

from typing import NamedTuple

# Categories of reuse terms, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "share_alike",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class License(NamedTuple):
    """A license or license family, its category in `TERMS`, and the templates that identify it."""

    name: str
    terms: str
    templates: tuple[str, ...]


# Templates are common notices and excerpts from published license texts and standard headers.
LICENSES = (
    License(
        "CC0-1.0",
        "public_domain",
        (
            "CC0 1.0 Universal",
            "Creative Commons Zero",
            "dedicated to the public domain",
        ),
    ),
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        (
            "Apache License, Version 2.0",
            "under the Apache 2.0 License",
            "SPDX-License-Identifier: Apache-2.0",
            "www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    License(
        "BSD",
        "permissive",
        (
            "under the BSD License",
            "SPDX-License-Identifier: BSD",
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met: Redistributions of source"
            " code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer.",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
        ),
    ),
    License(
        "CC-BY",
        "permissive",
        (
            "CC BY 3.0",
            "CC BY 4.0",
            "Creative Commons Attribution 3.0",
            "Creative Commons Attribution 4.0",
            "Creative Commons Attribution License",
        ),
    ),
    License(
        "CC-BY-SA",
        "share_alike",
        ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    ),
    License(
        "MPL", "share_alike", ("Mozilla Public License", "SPDX-License-Identifier: MPL")
    ),
    License(
        "LGPL",
        "share_alike",
        ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    ),
    License(
        "GPL",
        "share_alike",
        (
            "GNU General Public License",
            "under the GNU GPL",
            "SPDX-License-Identifier: GPL",
        ),
    ),
    License(
        "AGPL",
        "share_alike",
        ("GNU Affero General Public License", "SPDX-License-Identifier: AGPL"),
    ),
    License(
        "CC-BY-ND",
        "no_derivatives",
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    ),
    License(
        "CC-BY-NC",
        "non_commercial",
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    ),
    License(
        "All-Rights-Reserved",
        "reserved",
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced, distributed, or transmitted",
        ),
    ),
)
