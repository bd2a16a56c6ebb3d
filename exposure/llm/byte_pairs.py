"""Token ids of texts for a byte-level tokenizer given as a file of ranks."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import tiktoken

# Letters, digits or other characters, each with one space in front, a few English endings, and white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token reaches across a single space or line end between other characters, so texts can be cut in front of these.
CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")


def runs_of_words(words: Iterable[str], most: int = 100_000) -> Iterator[list[str]]:
    """Lists of about ``most`` characters whose words can be encoded as one text; words with white space at an end stand alone."""
    run, characters = [], 0
    for word in words:
        if len(word) < 2 or word[0] not in " \n" or word[1].isspace() or word[-1].isspace():
            yield [word]
            continue
        run.append(word)
        characters += len(word)
        if characters > most:
            yield run
            run, characters = [], 0
    if run:
        yield run


class ByteTokenizer:
    """Ids by byte pairs.  The ids of each word are kept; the store starts anew when it holds ``most`` words.

    ``ranks`` is the content of a rank file: a token's bytes in base 64 and its id on each line.
    ``special`` names tokens that texts may hold as one id; all else is ordinary text.
    """

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None, most: int = 1_000_000) -> None:
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte pairs", pat_str=SPLITS, mergeable_ranks=pairs, special_tokens=special or {})
        self.special, self.most = set(special or ()), most
        self.known: dict[str, bytes] = {}
        self.sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token, rank in [*pairs.items(), *((name.encode(), rank) for name, rank in (special or {}).items())]:
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())

    def _learn(self, words: Iterable[str]) -> None:
        """Add the ids of new words.  Many are encoded as one text, which saves calls, and told apart by their bytes."""
        for run in runs_of_words(words):
            ids = self.encode("".join(run))
            ends = np.searchsorted(self.sizes[ids].cumsum(), np.cumsum([len(word.encode()) for word in run])) + 1
            data, places = ids.astype("<u4").tobytes(), [0, *(ends * 4).tolist()]
            self.known.update(zip(run, [data[a:b] for a, b in zip(places, places[1:])]))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [CUTS.split(text) for text in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = set().union(*words)
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4") for own in words]
