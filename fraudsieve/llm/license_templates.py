"""Text templates for the license scan. Matching ignores case and punctuation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Assigns ``label`` to passages whose word edit distance from ``text`` is at most ``edit_percent`` of its words."""

    label: str
    text: str
    edit_percent: int = 0


# Phrases that identify a license family. These require an exact match.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Names of specific licenses. They often differ by a single word, so these also require an exact match.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Standard license notices. Copies are often slightly reworded, so these use fuzzy matching.
NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        edit_percent=20,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
        edit_percent=20,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
        edit_percent=20,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        edit_percent=20,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software",
        edit_percent=20,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        edit_percent=20,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        edit_percent=20,
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *NOTICES)
