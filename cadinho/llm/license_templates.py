"""Standard notice templates for common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. The `required` words distinguish it from similar licenses and must all match."""

    license: str
    text: str
    required: str = ""


# The GNU licenses: SPDX identifier, full name and version.
_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# The Creative Commons licenses: abbreviation and full name.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    LicenseTemplate("MIT", "Licensed under the MIT License.", "MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla",
    ),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
    *(
        LicenseTemplate(spdx_id, text, f"{name} {version}")
        for spdx_id, name, version in _GNU
        for text in (
            f"Licensed under the GNU {name}, version {version}.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} as published by the Free Software Foundation, either version {version} of the License.",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            f"Licensed under {name} {version}.",
            f"{name} {version}",
        )
        for short_name, full_name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
)
