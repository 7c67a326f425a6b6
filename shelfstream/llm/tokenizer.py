"""Compile a `tokenizers` file into two transducers: a pre-tokenizer (text to words) and BPE (words to tokens)."""

import json
import re
import unicodedata

import numpy as np
from tokenizers import Tokenizer, normalizers

from shelfstream.llm.merges import NO_TOKEN, SPECIAL, START, WORD_END, MergeRules
from shelfstream.llm.transducer import Transducer

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Supported tokenizer configuration: lowercased byte-level BPE with an end-of-word suffix.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_BREAK_HERE, _BREAK_ONE_BACK = 1, 2
# Surrogate code points serve as placeholders for special tokens because they never occur in valid text.
_PLACEHOLDER_CODE_POINT = 0xD800
# The only letter that lowercases to two code points.
_DOTTED_I = "İ"


def check_supported(config: dict) -> None:
    """Raise `ValueError` if the transducers cannot exactly reproduce a tokenizer with this config."""
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "Only lower-cased byte-level BPE tokenizers with marked word ends can be compiled"
        )


class CompiledTokenizer:
    """Batch tokenizer that matches `tokenizers.Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, source: str):
        config = json.loads(source)
        check_supported(config)
        model = config["model"]
        special_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rules = MergeRules(
            model["vocab"],
            merges,
            model["end_of_word_suffix"],
            [token["id"] for token in special_tokens],
        )
        self._stand_ins = {
            token["content"]: chr(_PLACEHOLDER_CODE_POINT + i)
            for i, token in enumerate(special_tokens)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._stand_ins)) or '(?!)'})"
        )
        # Use `tokenizers` for case mapping and character classes because its Unicode tables differ from Python's.
        self._library = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._lower = np.zeros(0x110000, np.uint32)
        self._kind = np.zeros(0x110000, np.uint8)
        self._scanner = Transducer("", _scan, 128)
        self._merger = Transducer(
            START, self._rules.step, SPECIAL + len(special_tokens)
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        symbols, boundaries = self._symbols(texts)
        return np.diff(self._merger.run(symbols).emitted_before(boundaries))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text's IDs."""
        symbols, boundaries = self._symbols(texts)
        run = self._merger.run(symbols)
        last_token = run.labels()
        is_token_end = np.zeros(len(symbols), bool)
        ends = np.flatnonzero(
            (symbols >= WORD_END) & (last_token[: len(symbols)] != NO_TOKEN)
        )
        while len(ends):
            is_token_end[ends] = True
            ends -= self._rules.n_symbols[last_token[ends]]
            ends = ends[symbols[ends] < WORD_END]
        return last_token[np.flatnonzero(is_token_end)], run.emitted_before(boundaries)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the BPE transducer's input, with space delimiters around each text, and the delimiter positions."""
        texts = [self._normalized(text) for text in texts]
        joined = " ".join(["", *texts, ""])
        code_points = np.frombuffer(
            joined.encode("utf-32-le", "surrogatepass"), np.uint32
        ).astype(np.intp)
        for code_point in np.unique(
            code_points[self._kind.take(code_points) == 0]
        ).tolist():
            self._classify(code_point)
        breaks = np.pad(
            self._scanner.run(self._kind.take(code_points)).labels()[
                : len(code_points)
            ],
            (0, 2),
            constant_values=1,
        )
        is_word_end = (breaks[1:-1] & _BREAK_HERE | breaks[2:] & _BREAK_ONE_BACK) > 0

        utf8_bytes = np.frombuffer(
            self._lower.take(code_points).tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        last_byte_idx = np.flatnonzero(np.r_[utf8_bytes[1:] >> 6 != 2, True])
        symbols = utf8_bytes.astype(np.int16)
        symbols[last_byte_idx[np.flatnonzero(is_word_end)]] += WORD_END
        special_idx = np.flatnonzero(
            (code_points >= _PLACEHOLDER_CODE_POINT)
            & (code_points < _PLACEHOLDER_CODE_POINT + len(self._stand_ins))
        )
        symbols[last_byte_idx[special_idx]] = (
            code_points[special_idx] - _PLACEHOLDER_CODE_POINT + SPECIAL
        )
        return (
            symbols,
            last_byte_idx[np.cumsum([0, *(len(text) + 1 for text in texts)])],
        )

    def _normalized(self, text: str) -> str:
        """Replace special tokens with placeholders and normalize the text so it can be lowercased per code point."""
        parts = self._special.split(text)
        for i, part in enumerate(parts):
            if i % 2:
                parts[i] = self._stand_ins[part]
            elif _DOTTED_I in part or not unicodedata.is_normalized("NFC", part):
                parts[i] = self._library.normalizer.normalize_str(part)
        return "".join(parts)

    def _classify(self, code_point: int) -> None:
        """Cache a code point's lowercase form and the character that represents its class in `_scan`."""

        def count_words(text: str) -> int:
            return len(self._library.pre_tokenizer.pre_tokenize_str(text))

        is_placeholder = chr(code_point) in self._stand_ins.values()
        lower = (
            " "
            if is_placeholder or not count_words(chr(code_point))
            else normalizers.Lowercase().normalize_str(chr(code_point))
        )
        if lower in " ".join(_CONTRACTIONS):
            char_class = lower
        else:
            char_class = (
                "a"
                if count_words("a" + lower) == 1
                else "0" if count_words(lower * 2) == 2 else "!"
            )
        self._lower[code_point], self._kind[code_point] = ord(lower), ord(char_class)


def _scan(state: str, symbol: int) -> tuple[str, int, int]:
    """Compute one transition of the `_WORD_PATTERN` transducer, labelling where a word or space starts.

    The state is "a" in a run of letters, "!" in a run of punctuation or symbols, the matched prefix of a
    contraction, or the empty string otherwise.
    """
    char = chr(symbol)
    if state.startswith("'"):
        if any(contraction.startswith(state + char) for contraction in _CONTRACTIONS):
            return "" if state + char in _CONTRACTIONS else state + char, 0, 0
        if state != "'":
            next_state, _, breaks = _scan("a", symbol)
            return next_state, 0, breaks | _BREAK_ONE_BACK
        state = "!"
    char_class = "a" if char.isalpha() else "!" if char in "!'" else ""
    if char_class and char_class == state:
        return state, 0, 0
    return "'" if char == "'" else char_class, 0, _BREAK_HERE
