"""Pure Python reference implementations of the per-document operators."""

import os
import re
from collections import Counter
from functools import cache

from tokenizers import Tokenizer


def compute_quality_counts(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return 14 <= len(_extract_digits(value)) <= 19 and luhn_sum % 10 == 0


DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii_spans(text):
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_load_tokenizer = cache(Tokenizer.from_file)


def count_reference_tokens(tokenizer_name, text):
    return len(
        _load_tokenizer(tokenizer_path(tokenizer_name)).encode(
            text or "", add_special_tokens=False
        )
    )
