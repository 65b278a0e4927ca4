"""Licence sentences and rules on well-known licence texts."""

from __future__ import annotations

from returnlens.llm import licences

MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files, to deal in the Software
# without restriction.
#
# The above copyright notice and this permission notice shall be included in all
# copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
{}
This software is provided by the copyright holders and contributors "as is"."""
GPL = """This program is free software: you can redistribute it and/or modify it
under the terms of the GNU General Public License, either version 3 of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful."""


#: Text, its licences, and its known sentences outside every rule.
CASES = [
    (None, [], []),
    ("", [], []),
    ("Nothing here about a license.", [], []),
    ("Foo bar\nLicensed under CC BY-NC 4.0.\nMore. All rights reserved.", ["CC-BY-NC-4.0", "all rights reserved"], []),
    ("Released under the MIT License. Released under the MIT License.", ["MIT"], []),
    (MIT, ["MIT"], []),
    (MIT.partition("#\n")[0], [], ["mit-grant"]),
    (BSD.format("3. Neither the name of the holder may be used."), ["BSD-3-Clause"], []),
    (BSD.format(""), ["BSD-2-Clause"], []),
    (GPL, ["GPL-3.0-or-later"], []),
    ("This project is licensed under the MIT License.", ["MIT"], []),
    ("This file is licensed under the Apache License, Version 2.0 (the \"License\").", ["Apache-2.0"], []),
    ("# Licensed under the\n# Apache License, Version 2.0", ["Apache-2.0"], []),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"], []),
    ("This project is not licensed under the MIT License.", [], []),
    ("It was released under the. MIT License texts are short.", [], []),
    (GPL.replace("GNU General", "GNU Lesser General"), ["LGPL-3.0-or-later"], []),
    (GPL.replace("GNU General", "GNU Affero General"), ["AGPL-3.0-or-later"], []),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"], []),
    ("The library is distributed under the terms of the GNU LGPL v2.1.", ["LGPL-2.1"], []),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", ["MPL-2.0"], []),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.", ["ISC"], []),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"], []),
    ("The data are published under CC0 1.0.", ["CC0-1.0"], []),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"], []),
    ("x\n# SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"], []),
    ("License: MIT", ["MIT"], []),
    ('{"name": "x", "license": "BSD-3-Clause"}', ["BSD-3-Clause"], []),
    ("MIT License\n\nCopyright (c) 2020 Ann", ["MIT"], []),
    ("MIT License\n\n" + MIT, ["MIT"], []),
    ("\n      Apache License\n      Version 2.0, January 2004\n   http://www.apache.org/licenses/", ["Apache-2.0"], []),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n", ["GPL-2.0"], []),
    ("Eclipse Public License - v 2.0\n", ["EPL-2.0"], []),
    ("Made available under the terms of the Eclipse Public License v1.0", ["EPL-1.0"], []),
    ("It can be distributed, you can redistribute it and/or modify it under the terms of the GNU General\n"
     "Public License version 2 as published by the Free Software Foundation.", ["GPL-2.0-only"], []),
    ("This is not licensed under the\nMIT License\n", [], []),
    ("We compared every license: mostly MIT ones.", [], []),
    ("word " * 200_000 + ". Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], []),
]


def test_licences(spark):
    rows = [(i, text, "x") for i, (text, _, _) in enumerate(CASES)]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string, rest string")
    found = licences.find_licences(docs).collect()
    assert len(found) == 2 * len(CASES)
    wrong = {r["doc_id"]: (r["licences"], r["unexplained"]) for r in found if (r["licences"], r["unexplained"]) != CASES[r["doc_id"]][1:]}
    assert wrong == {}
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_every_sentence_holds_a_hint():
    assert all(any(h in sentence for h in licences.HINTS) for sentence in licences.SENTENCES)
