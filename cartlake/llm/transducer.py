"""A word-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

The transducer reads code points. A state consists of the current word's kind and its *pending*
suffix, whose tokenization can still change. Each transition is annotated with the number of
tokens it finalizes. Transitions are compiled on first use, as in a regex engine's lazy DFA,
because a corpus visits only a small fraction of all states.
"""

import json
import re
from enum import IntEnum
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer, normalizers

from cartlake.llm.arrays import GOLDEN_RATIO_64, distinct

START_STATE = 0

# Valid text never contains a lone surrogate, so it is a safe placeholder for special tokens.
SPECIAL_TOKEN = "\ud800"

# Pre-tokenization regex of the supported tokenizers, and the contractions it splits off as words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

NO_MERGE_RANK = 1 << 30

# NFC normalization is a no-op unless the text contains a character at or above U+0300.
MAY_COMPOSE = re.compile(r"[^\x00-\u02ff]")


class CharacterKind(IntEnum):
    """The class of a character, and of a word that starts with it."""

    SPACE, LETTER, DIGIT, OTHER, CONTRACTION = range(5)


def check_supported(definition: str) -> None:
    """Raise ``ValueError`` unless the definition is of the family that can be compiled."""
    spec = json.loads(definition)
    normalizer_types = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", ())
    ]
    pre_tokenizer_steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", ())
    if (
        normalizer_types != ["NFC", "Replace", "Lowercase"]
        or [step.get("pattern") for step in pre_tokenizer_steps]
        != [{"Regex": WORD_PATTERN}, None]
        or not spec["model"].get("end_of_word_suffix")
        or any(
            token["normalized"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only lower-casing BPE tokenizers with word ends can be compiled"
        )


class Transducer:
    """A token-counting transducer whose transitions are compiled lazily by :meth:`step`."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), reverse=True
        )
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._word_end = model["end_of_word_suffix"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        stems = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._beginnings = {
            stem[: end + 1] for stem in stems for end in range(len(stem))
        }
        self.reset()

    def reset(self) -> None:
        """Clear all compiled transitions and caches, freeing memory and invalidating state IDs."""
        self.n_transitions = 0
        self._states = [(CharacterKind.SPACE, "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = np.full((1 << 16, 2), -1, np.int64)
        self._spellings: dict[str, list[tuple[CharacterKind, str]]] = {}
        self._open_cuts = {"": 1}

    def symbols(self, text: str) -> str:
        """Return the transducer input: NFC-normalized text with one symbol per special token."""
        return SPECIAL_TOKEN.join(
            (
                normalizers.NFC().normalize_str(part)
                if not part.isascii() and MAY_COMPOSE.search(part)
                else part
            )
            for part in self._special.split(text)
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << 21 | symbols
        transitions = self._look_up(keys)
        if (miss_indices := np.flatnonzero(transitions < 0)).size:
            self._compile(distinct(keys[miss_indices]))
            transitions[miss_indices] = self._look_up(keys[miss_indices])
        return transitions >> 16, transitions & 0xFFFF

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key in the transition table by linear probing, returning -1 if absent."""
        slots = self._home_slots(keys)
        entries = self._table.take(slots, axis=0)
        unmatched = np.flatnonzero(entries[:, 0] != keys)
        while (unmatched := unmatched[entries[unmatched, 0] >= 0]).size:
            slots[unmatched] += 1
            entries[unmatched] = self._table.take(slots[unmatched], axis=0, mode="wrap")
            unmatched = unmatched[entries[unmatched, 0] != keys[unmatched]]
        return entries[:, 1]

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> 65 - len(self._table).bit_length()
        ).view(np.int64)

    def _compile(self, keys: np.ndarray) -> None:
        """Compile and insert the transitions for ``keys``, keeping the load factor at most 1/3."""
        transitions = [
            self._transition(key >> 21, chr(key & 0x1FFFFF)) for key in keys.tolist()
        ]
        entries = np.column_stack([keys, transitions])
        self.n_transitions += len(keys)
        if 3 * self.n_transitions > len(self._table):
            entries = np.concatenate([entries, self._table[self._table[:, 0] >= 0]])
            self._table = np.full(
                (1 << (3 * self.n_transitions).bit_length(), 2), -1, np.int64
            )
        slots = self._home_slots(entries[:, 0])
        while len(entries):
            is_free = self._table[slots, 0] < 0
            self._table[slots[is_free]] = entries[is_free]
            has_collision = self._table[slots, 0] != entries[:, 0]
            entries = entries[has_collision]
            slots = (slots[has_collision] + 1) % len(self._table)

    def _transition(self, state: int, symbol: str) -> int:
        """Return the next state ID, packed with the emitted token count in the low 16 bits."""
        word_kind, pending = self._states[state]
        emitted = int(symbol == SPECIAL_TOKEN)
        for char_kind, char_bytes in self._spelled(
            " " if symbol == SPECIAL_TOKEN else symbol
        ):
            if word_kind == CharacterKind.CONTRACTION and not _continues_contraction(
                pending, char_bytes
            ):
                word_kind = CharacterKind.OTHER
                if len(pending) > 1:
                    word_kind = CharacterKind.LETTER
                    pending = pending[1:]
                    emitted = emitted + 1
            if word_kind not in (char_kind, CharacterKind.CONTRACTION):
                emitted += self._count_closed(pending)
                word_kind = (
                    CharacterKind.CONTRACTION if char_bytes == "'" else char_kind
                )
                pending = ""
            pending += char_bytes
            if word_kind == CharacterKind.DIGIT or pending in CONTRACTIONS:
                word_kind, pending, emitted = (
                    CharacterKind.SPACE,
                    "",
                    emitted + self._count_closed(pending),
                )
            elif word_kind in (CharacterKind.LETTER, CharacterKind.OTHER):
                boundary_mask = self._settled_cuts(pending)
                pending = pending[boundary_mask.bit_length() - 1 :]
                emitted = emitted + boundary_mask.bit_count() - 1
        next_state = (word_kind, pending)
        if (
            next_state_id := self._numbers.setdefault(next_state, len(self._states))
        ) == len(self._states):
            self._states.append(next_state)
        return next_state_id << 16 | emitted

    def _spelled(self, symbol: str) -> list[tuple[CharacterKind, str]]:
        """Return the kind and byte-level encoding of each character in the lowercased symbol.

        Delegates to the ``tokenizers`` library so that its Unicode version applies, not Python's.
        """
        if symbol not in self._spellings:
            pre_tokenize = self._splitter.pre_tokenize_str
            self._spellings[symbol] = encoded_chars = []
            for char in self._normalizer.normalize_str(symbol):
                if not pre_tokenize(char):
                    encoded_chars.append((CharacterKind.SPACE, ""))
                elif len(pre_tokenize("a" + char)) == 1:
                    encoded_chars.append(
                        (CharacterKind.LETTER, pre_tokenize(char)[0][0])
                    )
                else:
                    char_kind = (
                        CharacterKind.DIGIT
                        if len(pre_tokenize(char + char)) == 2
                        else CharacterKind.OTHER
                    )
                    encoded_chars.append((char_kind, pre_tokenize(char)[0][0]))
        return self._spellings[symbol]

    def _settled_cuts(self, pending: str) -> int:
        """Return a bitmask of the token boundaries that hold for any continuation of the word.

        The token covering the last byte must start where the remaining suffix is a prefix of a
        vocabulary token. The bytes before that position are merged as they would be in isolation.
        """
        boundary_mask = -1
        for start in range(len(pending)):
            if pending[start:] in self._beginnings:
                prefix = pending[:start]
                if prefix not in self._open_cuts:
                    self._open_cuts[prefix] = _token_boundary_mask(
                        self._merged(list(prefix))
                    )
                boundary_mask &= self._open_cuts[prefix]
        return boundary_mask

    def _count_closed(self, pending: str) -> int:
        """Count the tokens in the pending bytes, assuming they end the word."""
        return (
            len(self._merged([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merged(self, tokens: list[str]) -> list[str]:
        """Apply the lowest-ranked BPE merge, leftmost first, until none applies."""
        while len(tokens) > 1:
            ranks = [self._ranks.get(pair, NO_MERGE_RANK) for pair in pairwise(tokens)]
            if (min_rank := min(ranks)) == NO_MERGE_RANK:
                break
            pos = ranks.index(min_rank)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return tokens


def _continues_contraction(pending: str, char_bytes: str) -> bool:
    return bool(char_bytes) and any(
        contraction.startswith(pending + char_bytes) for contraction in CONTRACTIONS
    )


def _token_boundary_mask(tokens: list[str]) -> int:
    mask = 1
    for token in reversed(tokens):
        mask = mask << len(token) | 1
    return mask
