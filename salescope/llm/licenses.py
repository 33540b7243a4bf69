"""License notices found by templates with optional and replaceable parts.

A template is a line of words: ``[a b]`` may be missing, ``{a|b c}`` is one of
two wordings, ``<2-9>`` stands for two to nine words of any kind, everything
else has to match word by word.
Each compiles to an automaton over word hashes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.blocks import BYTE_BASE, LOWER, range_hashes, spans, with_text_columns

#: Names of licenses, counted wherever their words stand consecutively.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_MIT_DISCLAIMER = (
    "<1-3> is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
    "fitness for a particular purpose and {noninfringement|non infringement} in no event shall <1-20> be liable for any claim damages or other liability "
    "whether in an action of contract tort or otherwise arising from out of or in connection with <1-3> or the use or other dealings in <1-3>"
)
_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "<0-1> redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer [and] "
    "<0-1> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution [and] "
)
_BSD_ADVERTISING = "<0-1> all advertising materials mentioning features or use of this software must display the following {acknowledgement|acknowledgment} this product includes software developed by <1-30> "
_BSD_NAMES = "<0-1> neither the name of <1-20> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission "
_BSD_DISCLAIMER = (
    "this software is provided by <1-20> as is and any express or implied warranties including but not limited to the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed in no event shall <1-20> be liable for any direct indirect incidental special exemplary or consequential damages "
    "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
    "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such damage"
)

#: Notices that refer to public licenses, and licenses whose whole mandatory wording is there (``-text``).
TEMPLATES = {
    "agpl-3.0": "gnu affero general public license [as published by the free software foundation either] version 3",
    "apache-2.0": "licensed under the apache license [version] 2 0",
    "bsd-notice": "governed by a bsd [style] license",
    "bsd-2-clause-text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4-clause-text": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    "cc-by-4.0": "[creative commons] cc by 4 0",
    "cc-by-nc-4.0": "[creative commons] cc by nc 4 0",
    "cc-by-sa-4.0": "[creative commons] cc by sa 4 0",
    "gpl-2.0": "gnu general public license [as published by the free software foundation either] version 2",
    "gpl-3.0": "gnu general public license [as published by the free software foundation either] version 3",
    "isc-text": (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies "
        "the software is provided as is and <1-20> {disclaims|disclaim} all warranties with regard to this software including all implied warranties of merchantability and fitness "
        "in no event shall <1-20> be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
        "whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software"
    ),
    "mit-notice": "under the [terms of the] mit license",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of <1-12> to deal in <1-3> without restriction "
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of <1-3> "
        "and to permit persons to whom <1-3> {is|are} furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of <1-3> " + _MIT_DISCLAIMER
    ),
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "unlicense-notice": "this is free and unencumbered software released into the public domain",
    "unlicense-text": (
        "this is free and unencumbered software released into the public domain "
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary "
        "for any purpose commercial or {non commercial|noncommercial} and by any means "
        "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest in the software to the public domain "
        "we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors "
        "we intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law " + _MIT_DISCLAIMER
    ),
}

#: Digits, letters and all bytes beyond ASCII belong to words.
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = spans(_WORD[data], offsets)
    return range_hashes(LOWER[data], starts, ends, BYTE_BASE), first


def _hashes(words: str) -> list[int]:
    data = np.frombuffer(words.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0].tolist()


class Template:
    """An automaton that accepts word sequences; every state is a place in the template."""

    def __init__(self, text: str):
        #: (word, None), or (None, next state) for a free move; words of None match anything.
        self.steps: list[tuple[int | None, int | None]] = []
        self.any: set[int] = set()
        #: Free moves that have to be made.
        self.jumps: set[int] = set()
        self.anchor: list[int] = []
        for optional, one, other, low, high, plain in re.findall(r"\[([^]]*)\]|\{([^|]*)\|([^}]*)\}|<(\d+)-(\d+)>|([^\[{<]*\w[^\[{<]*)", text):
            if plain:
                if len(_hashes(plain)) > len(self.anchor):
                    self.anchor, self.lead = _hashes(plain), len(self.steps)
                self.steps += [(h, None) for h in _hashes(plain)]
            elif optional:
                words = _hashes(optional)
                self.steps += [(None, len(self.steps) + 1 + len(words)), *((h, None) for h in words)]
            elif one:
                one, other = _hashes(one), _hashes(other)
                self.steps += [(None, len(self.steps) + 2 + len(one)), *((h, None) for h in one)]
                self.jumps.add(len(self.steps))
                self.steps += [(None, len(self.steps) + 1 + len(other)), *((h, None) for h in other)]
            else:
                for i in range(int(high)):
                    if i >= int(low):
                        self.steps.append((None, len(self.steps) + 2 * (int(high) - i)))
                    self.any.add(len(self.steps))
                    self.steps.append((0, None))

    def _reach(self, state: int) -> set[int]:
        found = {state}
        while state < len(self.steps) and self.steps[state][0] is None:
            if state not in self.jumps:
                found |= self._reach(state + 1)
            state = self.steps[state][1]
            found.add(state)
        return found

    def accepts(self, words: list[int]) -> int:
        """Length of the shortest accepted beginning of ``words``, or 0."""
        states = self._reach(0)
        for n, word in enumerate(words, 1):
            states = {t for s in states if s < len(self.steps) and self.steps[s][1] is None and (s in self.any or self.steps[s][0] == word) for t in self._reach(s + 1)}
            if len(self.steps) in states:
                return n
            if not states:
                return 0
        return 0


def places(hashes: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Words where the phrase begins, text bounds aside."""
    found = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == np.uint64(phrase[0])) if len(hashes) >= len(phrase) else np.zeros(0, int)
    for i, word in enumerate(phrase[1:], 1):
        found = found[hashes[found + i] == np.uint64(word)]
    return found


ADDED = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, license_score double"


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` plus the licenses each text names.

    ``n_base`` counts the places of :data:`PHRASES` and ``first_word`` and
    ``last_word`` are their first and last start, null without one.
    ``labels`` adds the templates that a part of the text fulfils.
    ``license_score`` is 1 with a fulfilled template, 0.5 with a mere name,
    else 0.  A null text is empty.  Words are runs of ASCII letters, digits
    and characters beyond ASCII, without regard to the case of A-Z.
    """
    phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]
    automata = [(label, Template(text)) for label, text in (TEMPLATES if templates is None else templates).items()]

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, first = word_hashes(data, offsets)
        n = len(offsets) - 1
        base, full = [set() for _ in range(n)], [set() for _ in range(n)]
        starts = []
        for label, phrase in phrases:
            at = places(hashes, phrase)
            text = np.searchsorted(first, at, "right") - 1
            whole = at + len(phrase) <= first[text + 1]
            starts.append(at[whole])
            for t in text[whole].tolist():
                base[t].add(label)
        for label, template in automata:
            for at in places(hashes, template.anchor).tolist():
                t = int(np.searchsorted(first, at, "right")) - 1
                # Optional and replaceable parts may stand before the anchor.
                for start in range(at, max(first[t], at - template.lead) - 1, -1):
                    if label not in full[t] and template.accepts(hashes[start : min(first[t + 1], start + len(template.steps))].tolist()):
                        full[t].add(label)
        at = np.sort(np.concatenate(starts))
        low, high = np.searchsorted(at, first[:-1]), np.searchsorted(at, first[1:])
        some = high > low
        begin = first[:-1][some]
        ends = [np.zeros(n, np.int64), np.zeros(n, np.int64)]
        ends[0][some], ends[1][some] = at[low[some]] - begin, at[high[some] - 1] - begin
        joined = [[",".join(sorted(x)) for x in rows] for rows in (base, [b | f for b, f in zip(base, full)])]
        return [pa.array(np.diff(first)), pa.array(high - low), *(pa.array(x, mask=~some) for x in ends), *(pa.array(x, pa.string()) for x in joined), pa.array([1.0 if f else 0.5 if b else 0.0 for b, f in zip(base, full)], pa.float64())]

    return with_text_columns(docs, text_column, compute, ADDED)
