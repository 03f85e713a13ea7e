"""Default licence names and standard notices for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the licence ``label``.

    A template without ``key_phrases`` is a licence name and must match word for word. One with
    them is a notice, which allows a fuzzy match as long as every key phrase is intact.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def title(self) -> str:
        return f"{self.label} notice" if self.key_phrases else self.text


# The four licence families covered by nearly every licence policy.
BASE_NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

OTHER_NAMES = (
    Template("lgpl", "gnu lesser general public license"),
    Template("lgpl", "gnu library general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("gfdl", "gnu free documentation license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "bsd license"),
    Template("bsd", "bsd 2 clause"),
    Template("bsd", "bsd 3 clause"),
    Template("isc", "isc license"),
    Template("boost", "boost software license"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-nd", "creative commons attribution noderivatives"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc0", "cc0 1 0"),
    Template("apache", "spdx license identifier apache"),
    Template("gpl", "spdx license identifier gpl"),
    Template("mit", "spdx license identifier mit"),
    Template("all-rights-reserved", "all rights reserved"),
)

# The opening of each published notice, with key phrases that distinguish it from similar licences.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        ("apache", "in compliance with"),
    ),
    *(
        Template(
            label,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} License as published by the Free Software Foundation",
            (name, "free software foundation"),
        )
        for label, name in (
            ("gpl", "GNU General Public"),
            ("lgpl", "GNU Lesser General Public"),
            ("agpl", "GNU Affero General Public"),
        )
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("for any purpose", "is hereby granted"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
        ("mozilla public", "is subject to"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions",
        ("is granted to anyone", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = BASE_NAMES + OTHER_NAMES + NOTICES
