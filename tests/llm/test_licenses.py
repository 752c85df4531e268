"""Licence notices and what files inherit from the folders above them."""

from shelfsync.llm.licenses import scan_licenses

FILES = [
    ("p/LICENSE", "Released under the MIT License.\n"),
    ("p/a.py", "import os\n"),
    ("p/x/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("p/x/y/b.py", "print(1)"),
    ("p/x/y/c.py", "# licensed under the apache license, version 2.0\nprint(1)"),
    ("px/d.py", "print(1)"),
    ("q/license_key.py", "the license of this key expires under some version"),
    ("q/e.py", None), ("q/f.py", ""), (None, "All rights reserved."), (None, None),
    ("p/x/y/b.py", "print(1)"),
    ("p/long.py", "x = 1\n" * 100_000 + "All rights reserved."),
]
WANT = [
    ("p/LICENSE", "MIT", "notice", None), ("p/a.py", "MIT", "folder", "p"), ("p/x/COPYING.txt", "GPL-3.0-only", "notice", None),
    ("p/x/y/b.py", "GPL-3.0-only", "folder", "p/x"), ("p/x/y/c.py", "Apache-2.0", "notice", None), ("px/d.py", None, None, None),
    ("q/license_key.py", None, None, None), ("q/e.py", None, None, None), ("q/f.py", None, None, None),
    (None, "LicenseRef-proprietary", "notice", None), (None, None, None, None), ("p/x/y/b.py", "GPL-3.0-only", "folder", "p/x"),
    ("p/long.py", "LicenseRef-proprietary", "notice", None),
]


def test_notices_and_folders(spark):
    files = spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, license string")
    found = scan_licenses(files)
    assert sorted(map(tuple, found.select("path", "license", "origin", "folder").collect()), key=str) == sorted(WANT, key=str)
    assert scan_licenses(files.limit(0)).count() == 0


def test_root_folder(spark):
    files = spark.createDataFrame([("LICENSE", "All rights reserved."), ("a/b.py", "x")], "path string, text string")
    assert {tuple(r) for r in scan_licenses(files).select("path", "license", "folder").collect()} == {
        ("LICENSE", "LicenseRef-proprietary", None), ("a/b.py", "LicenseRef-proprietary", "")}


def test_notices_inside_lines_and_across_them(spark):
    texts = {
        "Copyright 2020 Acme. Licensed under the Apache License, Version 2.0. See the file for details.": "Apache-2.0",
        "# Licensed under the Apache\n# License, Version 2.0.\nimport os": "Apache-2.0",
        "/* This work is licensed under the GNU\n * General Public License, version 3. */ int x;": "GPL-3.0-only",
        "some words before it " * 50 + "released under the MIT License and more words after it" * 50: "MIT",
        "the apache helicopter needs a license, and this is the second version of 2.0 texts under review": None,
    }
    files = spark.createDataFrame([(f"{i}.c", t) for i, t in enumerate(texts)], "path string, text string")
    assert [r["license"] for r in scan_licenses(files).orderBy("path").collect()] == list(texts.values())


def test_common_licences_and_their_relatives(spark):
    gnu = "This program is free software{} you can redistribute it and/or\n# modify it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n"
    bsd = """Copyright (c) 2019, Some Owner\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n
* Redistributions of source code must retain the above copyright notice, this\n  list of conditions and the following disclaimer.\n
* Redistributions in binary form must reproduce the above copyright notice,\n  this list of conditions and the following disclaimer in the documentation\n  and/or other materials provided with the distribution.\n
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\nAND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE\nIMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE\nDISCLAIMED."""
    third = "* Neither the name of the copyright holder nor the names of its\n  contributors may be used to endorse or promote products derived from\n  this software without specific prior written permission.\n\n"
    want = [
        ("MIT License\n\nCopyright (c) 2021 Some Owner\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.", "MIT"),
        (bsd.format(""), "BSD-2-Clause"), (bsd.format(third), "BSD-3-Clause"),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <http://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.\n\n Preamble\n" + gnu.format(":", "", ",", "3"), "GPL-3.0-only"),
        ("                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n   1. Definitions.", "Apache-2.0"),
        ("Licensed under the MIT License.", "MIT"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (gnu.format(";", "", ";", "2"), "GPL-2.0-or-later"), (gnu.format(":", "", ",", "3"), "GPL-3.0-or-later"),
        (gnu.format(":", "Lesser ", ",", "3"), "LGPL-3.0-or-later"), (gnu.format(":", "Affero ", ",", "3"), "AGPL-3.0-or-later"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy", "MPL-2.0"),
        ("Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\n    PUBLIC LICENSE (\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION\n    OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.\n\n1. DEFINITIONS", "EPL-2.0"),
        ("This program and the accompanying materials are made\n * available under the terms of the Eclipse Public License 2.0\n * which is available at", "EPL-2.0"),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish", "Unlicense"),
        ("// SPDX-License-Identifier: BSL-1.0\nint x;", "BSL-1.0"), ("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file", "BSL-1.0"),
        ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", "GPL-2.0-only"), ("Copyright Some Owner. All rights reserved.", "LicenseRef-proprietary"),
    ]
    files = spark.createDataFrame([(f"{i:02}/LICENSE", t) for i, (t, _) in enumerate(want)], "path string, text string")
    assert [r["license"] for r in scan_licenses(files).orderBy("path").collect()] == [name for _, name in want]
