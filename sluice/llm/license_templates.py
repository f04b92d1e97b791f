"""Wording of common licences and notices, as templates.

Text between ``<<beginOptional>>`` and ``<<endOptional>>`` may be missing.
``<<var;max=N>>`` stands for up to N words of any kind, such as a name or a
year. All other wording is mandatory. Case and punctuation don't count.
"""

#: Short phrases that name a licence family or a claim, and the label of each.
PHRASES = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "all rights reserved",
}

#: Notices and whole licence texts, and the label of each.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "under the terms of the Apache License <<beginOptional>>Version<<endOptional>> 2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "licensed under the <<beginOptional>>terms of the<<endOptional>> MIT License",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;max=6>> and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in
        all copies or substantial portions of the Software.
        The Software is provided "as is", without warranty of any kind, express or implied,
        including but not limited to the warranties of merchantability, fitness for a
        particular purpose and noninfringement. In no event shall the <<var;max=8>> be liable
        for any claim, damages or other liability, whether in an action of contract, tort or
        otherwise, arising from, out of or in connection with the Software or the use or other
        dealings in the Software.
        """,
    ],
    "isc": [
        """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute
        this software for any purpose with or without fee is hereby granted, provided that
        the above copyright notice and this permission notice appear in all copies.
        The software is provided "as is" and <<var;max=8>> disclaims all warranties with regard
        to this software including all implied warranties of merchantability and fitness. In no
        event shall <<var;max=8>> be liable for any special, direct, indirect, or consequential
        damages or any damages whatsoever resulting from loss of use, data or profits, whether
        in an action of contract, negligence or other tortious action, arising out of or in
        connection with the use or performance of this software.
        """,
    ],
    "bsd": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> BSD License",
        """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:
        <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.
        <<beginOptional>>3.<<endOptional>> <<beginOptional>>Neither the name of <<var;max=12>>
        nor the names of its contributors may be used to endorse or promote products derived
        from this software without specific prior written permission.<<endOptional>>
        This software is provided by <<var;max=8>> "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and
        fitness for a particular purpose are disclaimed. In no event shall <<var;max=8>> be
        liable for any direct, indirect, incidental, special, exemplary, or consequential
        damages (including, but not limited to, procurement of substitute goods or services;
        loss of use, data, or profits; or business interruption) however caused and on any
        theory of liability, whether in contract, strict liability, or tort (including
        negligence or otherwise) arising in any way out of the use of this software, even if
        advised of the possibility of such damage.
        """,
    ],
    "mpl-2.0": [
        "under the <<beginOptional>>terms of the<<endOptional>> Mozilla Public License",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        """,
    ],
    "cc0-1.0": [
        "CC0 1.0 <<beginOptional>>Universal<<endOptional>>",
        """
        To the extent possible under law, <<var;max=12>> waived all copyright and related or
        neighboring rights to
        """,
    ],
    "unlicense": [
        """
        This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial,
        and by any means.
        """,
    ],
    "gpl-notice": [
        """
        licensed under the <<beginOptional>>terms of the<<endOptional>>
        <<beginOptional>>GNU<<endOptional>> General Public License
        """,
        """
        you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation
        """,
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
    ],
    "copyright": [
        "Copyright (c) <<var;max=8>> All rights reserved",
    ],
}
