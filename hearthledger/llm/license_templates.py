"""Text templates for detecting license names and notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A phrase that identifies license ``label`` when a match scores at least ``min_score``."""

    label: str
    text: str
    min_score: float = 1.0


# Names of the three most common software licenses.
COMMON_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other license names and standard phrases.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("bsd", "BSD 2-Clause"),
    Template("bsd", "BSD 3-Clause"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of standard license notices, fuzzy-matched because authors often reword them.
NOTICES = tuple(
    Template(label, text, min_score=0.7)
    for label, text in {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "this software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use "
        "this file except in compliance with the License",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, "
        "v. 2.0. If a copy of the MPL was not distributed with this file",
        "unlicense": "This is free and unencumbered software released into the public domain",
    }.items()
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
