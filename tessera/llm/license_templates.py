"""Licence texts and notices that ``licenses`` compares passages with.

Each entry is a licence's SPDX identifier (a family name where the wording fits
several versions) and one passage as it is published or usually written.
"""

MIT_PERMISSION = """\
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""

ISC_PERMISSION = """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""

APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

GNU_NOTICE = """\
This {work} is free software: you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

#: Licences whose notices differ in a word or a number only, so each needs its own.
GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

MPL_NOTICE = """\
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""

UNLICENSE_NOTICE = """\
This is free and unencumbered software released into the public domain."""

TEMPLATES = (
    ("MIT", MIT_PERMISSION),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", ISC_PERMISSION),
    ("BSD", BSD_CONDITIONS),
    ("BSD", "Released under the BSD License."),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *((license, GNU_NOTICE.format(work=work, name=name, version=version))
      for license, name, version in GNU_LICENSES for work in ("program", "library")),
    *((license, f"This work is licensed under the GNU {name}, version {version}.")
      for license, name, version in GNU_LICENSES),
    ("MPL-2.0", MPL_NOTICE),
    ("Unlicense", UNLICENSE_NOTICE),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
)
