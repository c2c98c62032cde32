"""Whole licence texts and notices as they stand in files; the holders are made up for the tests."""

from __future__ import annotations

import pytest

from kestrel.llm.licences import find_licences

MIT = """MIT License

Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
ISC = """Copyright (c) 2020, Jane Doe

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
BSD = """Copyright (c) 2020, Jane Doe

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
APACHE = """Copyright 2020 Jane Doe

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.
"""
GPL_3 = """Frobnicate, a tool
Copyright (C) 2020  Jane Doe

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
GPL_2 = GPL_3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")
LGPL = GPL_2.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1")
TEXTS = {"MIT": MIT, "ISC": ISC, "BSD": BSD, "Apache-2.0": APACHE, "GPL-3": GPL_3, "GPL-2": GPL_2, "LGPL-2.1": LGPL}


@pytest.mark.parametrize("form", ["plain", "comment", "windows", "no blank line"])
def test_whole_texts(spark, form):
    change = {"plain": lambda t: t, "comment": lambda t: "".join(f"# {x}".rstrip() + "\n" for x in t.splitlines()),
              "windows": lambda t: t.replace("\n", "\r\n"), "no blank line": lambda t: t.replace("Jane Doe\n\n", "Jane Doe\n")}[form]
    docs = spark.createDataFrame([(i, change(t)) for i, t in enumerate(TEXTS.values())], "doc_id long, text string")
    found = sorted(map(tuple, find_licences(docs).collect()))
    assert found == [(i, name, 1) for i, name in enumerate(TEXTS)]
