"""Wordings by which texts state their licence.

``STATEMENTS`` are short phrases that count wherever they stand.  ``NOTICES`` are longer
wordings, of which a text may leave out or change a part.  Case and punctuation don't matter.
"""

STATEMENTS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = [
    ("mit", "under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""),
    ("apache-2.0", "under the Apache License, Version 2.0"),
    ("apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("bsd", "under the BSD License"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("gpl-3.0", "under the GNU General Public License, version 3"),
    ("gpl", """you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation"""),
    ("lgpl", """you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as
        published by the Free Software Foundation"""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "under a Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "under a Creative Commons Attribution-ShareAlike"),
    ("cc-by", "under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
