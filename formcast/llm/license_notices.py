"""Phrases and standard notice templates used to detect common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. `key` distinguishes it from similar licenses and must match exactly."""

    label: str
    text: str
    key: str = ""


# Exact phrases that identify a license wherever they occur, mapped to the license label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Excerpts from the published license texts and their common short forms.
TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License", "mit license"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2", "Licensed under the Apache License, Version 2.0", "apache license"
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
    ),
    *(
        LicenseTemplate(f"gpl-{version}", text, f"version {version}")
        for version in (2, 3)
        for text in (
            f"licensed under the GNU General Public License, version {version}",
            "under the terms of the GNU General Public License as published by the Free Software"
            f" Foundation, either version {version} of the License",
        )
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU Lesser General Public License", "gnu lesser"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the GNU Affero General Public License", "gnu affero"
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "attribution 4",
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", "by sa"),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "attribution sharealike",
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", "by nc"),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "attribution noncommercial",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
