"""Byte-pair encoding of whole texts by their distinct words, and of those by their distinct runs.

The tokenizer splits a word into runs of letters, digits and signs, after Unicode normalisation,
and encodes each by itself.  In Latin words the runs can be found without normalisation, and far
fewer of them differ than words do, so the tokenizers library encodes each only once.  Words with
any other character go through the whole tokenizer, also once each.

The stores are bounded and start anew when full; that costs time and never changes a result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

WORD_STORE = 1_200_000
RUN_STORE = 600_000

_NORMAL = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same split for lower-cased Latin words, which a space sets apart.
_RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]| |[^ a-z0-9ß-öø-ÿ]+")
#: Stands between the ids of two words; no vocabulary has this id.
_GAP = 0xFFFFFFFF
#: Bytes of Latin words and the spaces between: printable ASCII and U+00C0 to U+00FF, but no ``<``, which can start a special token.
_LATIN = np.zeros(256, bool)
_LATIN[[*range(32, 127), *range(128, 192), 0xC3]] = True
_LATIN[ord("<")] = False

_encoders: dict[str, RunEncoder] = {}


def run_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """A tokenizer for runs set apart by spaces; none if ``tokenizer`` has other rules than those above."""
    rules = json.loads(tokenizer.to_str())
    splits = (rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    known = (
        (rules["normalizer"] or {}).get("normalizers") == _NORMAL
        and [s.get("type") for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"] == {"Regex": _SPLIT}
        and rules["post_processor"] is None
        and rules["model"].get("end_of_word_suffix") == "</w>"
        and all(t["content"].startswith("<") for t in rules["added_tokens"])
        and all(c in vocabulary and c + "</w>" in vocabulary for c in pre_tokenizers.ByteLevel.alphabet())
    )
    if not known:
        return None
    runs = Tokenizer(tokenizer.model)
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    runs.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.CharDelimiterSplit(" "), level])
    return runs


class RunEncoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids, with stores of words and runs."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.run_tokenizer = run_tokenizer(self.tokenizer)
        self.closes = np.array([str(self.tokenizer.id_to_token(k)).endswith("</w>") for k in range(self.tokenizer.get_vocab_size())])
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are not stored yet."""
        if len(self.words) + len(words) > WORD_STORE:
            self.words.clear()
        latin, others = [], words
        if self.run_tokenizer:
            latin, others = words, []
            if not _LATIN[np.frombuffer(b" ".join(words), np.uint8)].all():
                latin = [w for w in words if _LATIN[np.frombuffer(w, np.uint8)].all()]
                others = list(set(words).difference(latin))
        if latin:
            self.learn_latin(latin)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found, strict=True))

    def learn_latin(self, words: list[bytes]) -> None:
        """Encode Latin words by their runs."""
        runs = _RUNS.findall(b" ".join([*words, b""]).decode().lower())
        if len(self.runs) > RUN_STORE:
            self.runs.clear()
        self.runs[" "] = np.array([_GAP], "<u4").tobytes()
        new = list(set(runs).difference(self.runs))
        if new:
            ids = np.array(self.run_tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ends, raw = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist(), ids.tobytes()
            self.runs.update((run, raw[a:b]) for run, (a, b) in zip(new, pairwise([0, *ends]), strict=True))
        raw = b"".join(map(self.runs.__getitem__, runs))
        gaps = (4 * np.flatnonzero(np.frombuffer(raw, "<u4") == _GAP)).tolist()
        self.words.update((word, raw[a + 4 : b]) for word, (a, b) in zip(words, pairwise([-4, *gaps]), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The ids of each text of a block, as bytes."""
        raw, words, firsts = data.tobytes(), [], [0]
        for a, b in pairwise(offsets.tolist()):
            words += raw[a:b].split()
            firsts.append(len(words))
        distinct = dict.fromkeys(words)
        known = dict(zip(distinct, map(self.words.get, distinct), strict=True))
        new = [word for word, ids in known.items() if ids is None]
        self.learn(new)
        known.update((word, self.words[word]) for word in new)
        for a, b in pairwise(firsts):
            yield b"".join(map(known.__getitem__, words[a:b]))


def run_encoder(tokenizer_json: str) -> RunEncoder:
    """The encoder of this Python process for a tokenizer; it keeps its stores between tasks."""
    if tokenizer_json not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        _encoders.clear()
        _encoders[tokenizer_json] = RunEncoder(tokenizer_json)
    return _encoders[tokenizer_json]
