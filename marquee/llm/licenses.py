"""License notices in texts, recognised by how well known wordings help to compress them.

Sentences that speak of licenses are compressed twice for each known wording: alone,
and with the wording as a zstandard dictionary. The wording that saves most is
then compared word by word, and the result names every word that differs.

Longer notices and whole license texts run over several lines, often behind
comment signs. Around a line that speaks of licenses, the neighbouring words are
laid beside each wording whose words are nearly all there, and the stretch that
fits is compressed and compared in the same way.
"""

from __future__ import annotations

import bisect
import difflib
import re
from collections import Counter
from functools import cache
from importlib.resources import files

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual notices of common licenses, by SPDX identifier.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]
_GNU = "This program is free software{}you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{}either version {} of the License, or (at your option) any later version."
_MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
]
_BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
]
#: Notices that usually run over several lines.
NOTICES = [
    ("MIT", _MIT[0]),
    ("MIT", " ".join(_MIT)),
    ("BSD-3-Clause", _BSD[0]),
    ("BSD-2-Clause", " ".join(_BSD)),
    ("BSD-3-Clause", " ".join([*_BSD[:3], "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", _BSD[3]])),
    ("GPL-2.0", _GNU.format("; ", "", "; ", 2)),
    ("GPL-3.0", _GNU.format(": ", "", ", ", 3)),
    ("LGPL-2.1", _GNU.replace("program", "library").format("; ", "Lesser ", "; ", "2.1")),
    ("LGPL-3.0", _GNU.format(": ", "Lesser ", ", ", 3)),
    ("AGPL-3.0", _GNU.format(": ", "Affero ", ", ", 3)),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: Licenses whose whole text is kept in the folder license_texts.
WHOLE_TEXTS = ["Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
#: A block must shrink by this share with the wording as dictionary, and miss at most this share of its words.
LEAST_SAVED = 0.3
MOST_MISSING = 0.2

_CUE = re.compile(r"[Ll]icen[sc]|LICEN[SC]|[Cc]opyright|COPYRIGHT|[Pp]ermission is|[Rr]edistribution and|public domain")
_WORD = re.compile(r"[\w.-]*\w")
RESULT = "start long, end long, license string, saved double, missing_words int, differences string"


@cache
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    options = {"level": 19, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    parameters = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionaries = [zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, text in WORDINGS]
    return zstandard.ZstdCompressor(**options), [zstandard.ZstdCompressor(dict_data=d, compression_params=parameters) for d in dictionaries]


def compare_wording(block: str, wording: str) -> tuple[int, str]:
    """Words of the wording that the block lacks, and all differences as ``-missing`` and ``+added``
    between the first and last word that both have."""
    have, want = _WORD.findall(block), _WORD.findall(wording)
    steps = difflib.SequenceMatcher(None, want, have, autojunk=False).get_opcodes()
    changes = [s for s in steps if s[0] != "equal"]
    missing = sum(s[2] - s[1] for s in changes)
    shared = [k for k, s in enumerate(steps) if s[0] == "equal"]
    inner = [s for k, s in enumerate(steps) if s[0] != "equal" and (s[2] > s[1] or (shared and shared[0] < k < shared[-1]))]
    words = [w for _, a, b, c, d in inner for w in [*(f"-{x}" for x in want[a:b]), *(f"+{x}" for x in have[c:d])]]
    return missing, " ".join(words)


@cache
def _long_wordings() -> list[tuple[str, str, list[str], Counter]]:
    """License, text, words and word counts of the notices and whole texts, the longest first."""
    texts = [(name, files("marquee.llm").joinpath("license_texts", f"{name}.txt").read_text()) for name in WHOLE_TEXTS]
    known = [(name, text, _WORD.findall(text)) for name, text in [*NOTICES, *texts]]
    return [(*k, Counter(k[2])) for k in sorted(known, key=lambda k: -len(k[2]))]


@cache
def _primed(wording: str) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(19, write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _possible_wordings(words: list[re.Match]) -> list[tuple]:
    """The long wordings that a text has enough words for."""
    have = Counter(w[0] for w in words)
    return [w for w in _long_wordings() if (w[3] - have).total() <= int(MOST_MISSING * len(w[2]))]


def _wrapped_notice(text: str, words: list[re.Match], free: int, cue: int, wordings: list[tuple]) -> dict | None:
    """The notice of several lines around word number ``cue``: the wording that has most words in common, less those it misses.
    Words before number ``free`` belong to notices found before."""
    best, most = None, 0
    for license_id, wording, want, counts in wordings:
        allowed = int(MOST_MISSING * len(want))
        if len(want) <= most or len(words) - free < len(want) - allowed:
            continue
        first = max(free, cue - len(want) - allowed)
        near = [w[0] for w in words[first : cue + len(want) + allowed]]
        if (counts - Counter(near)).total() > allowed:
            continue
        longest = difflib.SequenceMatcher(None, want, near, autojunk=False).find_longest_match()
        begin = max(0, longest.b - longest.a - allowed)
        end = longest.b - longest.a + len(want) + allowed
        shared = [m for m in difflib.SequenceMatcher(None, want, near[begin:end], autojunk=False).get_matching_blocks() if m.size]
        if not shared:
            continue
        a, b = first + begin + shared[0].b, first + begin + shared[-1].b + shared[-1].size
        start, stop = words[a].start(), words[b - 1].end()
        missing, differences = compare_wording(text[start:stop], wording)
        data = re.sub(r"\s*\n[^\w\n(\"]*", " ", text[start:stop]).encode()
        saved = 1 - len(_primed(wording).compress(data)) / len(_compressors()[0].compress(data))
        if a <= cue < b and "\n" in text[start:stop] and missing <= allowed and saved >= LEAST_SAVED and len(want) - 2 * missing > most:
            most = len(want) - 2 * missing
            best = {"start": start, "end": stop, "license": license_id, "saved": saved, "missing_words": missing, "differences": differences}
    return best


def _sentence_notices(text: str, start: int, end: int) -> list[dict]:
    """Notices of one sentence within a line."""
    found = []
    for sentence in re.finditer(r"\S.*?(?:[.!?](?=\s|$)(?!\s*\d)|$)", text[start:end]):
        block = sentence[0]
        if not _CUE.search(block):
            continue
        plain, primed = _compressors()
        data = block.encode()
        alone = len(plain.compress(data))
        saved = [1 - len(c.compress(data)) / alone for c in primed]
        for best in sorted(range(len(saved)), key=lambda k: -saved[k])[:3]:
            license_id, wording = WORDINGS[best]
            missing, differences = compare_wording(block, wording)
            if saved[best] >= LEAST_SAVED and missing <= MOST_MISSING * len(_WORD.findall(wording)):
                place = start + sentence.start()
                found.append({"start": place, "end": place + len(block), "license": license_id, "saved": saved[best], "missing_words": missing, "differences": differences})
                break
    return found


def find_licenses(text: str | None) -> list[dict]:
    """License notices of a text with their place (code points), best wording and differences."""
    found, after, words = [], 0, None
    for cue in _CUE.finditer(text or ""):
        if cue.start() < after:
            continue
        if words is None:
            words = list(_WORD.finditer(text))
            ends = [w.end() for w in words]
            wordings = _possible_wordings(words)
        free = bisect.bisect_right(ends, after)
        notice = _wrapped_notice(text, words, free, bisect.bisect_right(ends, cue.start()), wordings)
        if notice:
            found.append(notice)
            after = notice["end"]
            continue
        start, end = max(after, text.rfind("\n", 0, cue.start()) + 1), text.find("\n", cue.end())
        after = end = len(text) if end < 0 else end
        found += _sentence_notices(text, start, end)
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per license notice in ``docs``: ``doc_id``, place, license, share saved, differences.

    Texts without a notice, null and empty ones give no row; repeated rows give
    repeated results.
    """

    def scan(column: pa.Array) -> pa.Array:
        fields = [("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()), ("saved", pa.float64()), ("missing_words", pa.int32()), ("differences", pa.string())]
        return pa.array([find_licenses(value.as_py()) for value in column], type=pa.list_(pa.struct(fields)))

    found = F.arrow_udf(scan, f"array<struct<{RESULT.replace(' ', ': ').replace(',: ', ', ')}>>")(F.col("text").cast("string"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")
