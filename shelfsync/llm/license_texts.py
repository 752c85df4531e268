"""Wordings of common licences: their texts or the heads of long ones, and the notices that name them."""

from __future__ import annotations

_AS_IS = "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BY = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY"
_COPY = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."

#: Texts of licences; of long ones the head, which no other licence has.
TEXTS = {
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
        to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software."""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""],
    "BSD-2-Clause": [f"{_BSD} {_BY} {_AS_IS}"],
    "BSD-3-Clause": [f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission. {_BY} {_AS_IS}"""],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."],
    "EPL-2.0": ["""Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").
        ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT."""],
    "Unlicense": ["""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means."""],
    "BSL-1.0": ["""Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of charge, to any person or
        organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use,
        reproduce, display, distribute, execute, and transmit the Software"""],
    "GPL-2.0-only": [f"GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc. {place} {_COPY}"
                     for place in ("", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA")],
    "LGPL-2.1-only": [f"GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc. {place} {_COPY}"
                      for place in ("", "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA")],
    **{f"{short}-3.0-only": [f"GNU {name} PUBLIC LICENSE Version 3, {day} 2007 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/> {_COPY}"]
       for short, name, day in (("GPL", "GENERAL", "29 June"), ("LGPL", "LESSER GENERAL", "29 June"), ("AGPL", "AFFERO GENERAL", "19 November"))},
}


def _notices() -> dict[str, list[str]]:
    out = {
        "MIT": ["Released under the MIT License.", "under the MIT License"],
        "ISC": ["under the ISC License"],
        "BSD-2-Clause": ["under the BSD 2-Clause License"],
        "BSD-3-Clause": ["under the BSD 3-Clause License"],
        "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "under the Apache License 2.0"],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "under the Mozilla Public License, version 2.0"],
        "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the Eclipse Public License, version 2.0"],
        "Unlicense": ["This is free and unencumbered software released into the public domain.", "released under the Unlicense"],
        "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    }
    for short, name, version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")):
        full, number = f"GNU {name}General Public License", version if "." in version else f"{version}.0"
        only, later = f"{short}-{number}-only", f"{short}-{number}-or-later"
        terms = f"you can redistribute it and/or modify it under the terms of the {full}"
        out[only] = [f"This work is licensed under the {full}, version {version}.", f"under the {full} version {version}", f"under the {full} v{number}",
                     f"{terms} version {version} as published by the Free Software Foundation"]
        out[later] = [f"{terms} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
                      f"under the {full} version {version} or later", f"under the {full}, version {version} or any later version"]
    for kind, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
                       ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
        out[f"CC-{kind}-4.0"] = [f"Licensed under CC {kind} 4.0.", f"Creative Commons Attribution{name} 4.0 International"]
    return {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in out.items()}


#: Wordings by SPDX identifier, in groups: one that is found outranks those of later groups.
TEMPLATES = (TEXTS, _notices(), {"LicenseRef-proprietary": ["All rights reserved."]})
