"""Text templates matched by the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A phrase or notice that identifies a license.

    Attributes:
        label: The license name reported for a match.
        text: The text to match, ignoring case and punctuation.
        required: Words in `text` that must match, as they distinguish it from related licenses.
    """

    label: str
    text: str
    required: str = ""


# Short phrases for which the scan counts exact occurrences.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", "under mit license"),
    LicenseTemplate("apache-2", "apache license version 2", "apache 2"),
    LicenseTemplate("cc-by-nc", "cc by nc", "nc"),
)

# Public license names and their standard notices.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "agpl-3", "GNU Affero General Public License, version 3", "affero 3"
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", "gnu 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", "gnu 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", "lesser"),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0", "mozilla 2"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2.0", "mozilla 2"),
    LicenseTemplate("cc-by", "CC BY 4.0", "cc"),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution 4.0 International", "attribution 4"
    ),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", "noncommercial"
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", "sharealike"
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", "cc0"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", "mit"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0", "apache 2"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        "apache",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        "gnu 2",
    ),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        "gnu 3",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
