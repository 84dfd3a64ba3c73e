"""Licence wording as templates. The markup is explained in ``licenses``."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Wording that stands for a licence: its own name, the licence and the text."""

    name: str
    license: str
    text: str


# Short phrases that name a licence.
PHRASES = (
    Template("mit phrase", "mit", "under the MIT License"),
    Template("apache-2 phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT."""

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: <<var;name="first";match=".{0,1}">>
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. <<var;name="second";match=".{0,1}">> Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """<<var;name="third";match=".{0,1}">> Neither the name of <<var;name="holder";match=".{1,20}">>
nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var;name="provider";match=".{1,20}">> "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES"""

# Licence texts and notices.
TEXTS = (
    Template(
        "mit text",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the
        Software. """
        + NO_WARRANTY,
    ),
    Template(
        "apache-2 notice",
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        <<var;name="work";match="this file|this work|these files">> except in compliance with the License.""",
    ),
    Template("bsd-2-clause text", "bsd-2-clause", f"{BSD_TERMS} {BSD_DISCLAIMER}"),
    Template("bsd-3-clause text", "bsd-3-clause", f"{BSD_TERMS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}"),
    Template(
        "isc text",
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "gpl-3 phrase",
        "gpl-3",
        """under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>>
        as published by the Free Software Foundation<<endOptional>>, <<beginOptional>>either<<endOptional>>
        version 3""",
    ),
    Template(
        "gpl-2 phrase",
        "gpl-2",
        """under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License<<beginOptional>>
        as published by the Free Software Foundation<<endOptional>>; <<beginOptional>>either<<endOptional>>
        version 2""",
    ),
    Template(
        "cc-by notice",
        "cc-by",
        """This work is licensed under a Creative Commons Attribution <<var;name="version";match="2.0|2.5|3.0|4.0">>
        <<var;name="place";match="International|Unported|Generic">> License""",
    ),
)
