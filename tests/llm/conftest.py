import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


#: Texts that break careless code: empty, blank, other scripts, special strings, odd spaces.
ODD_TEXTS = [
    None, "", " ", "\n", "  two  spaces ", "a b  c", "it's John's 'quoted'", "x" * 5000,
    "tab\tand\r\nbreaks\n\n\nend", "naïve café éè ñandú groß", "日本語のテキスト、漢字。", "a<|endoftext|>b</s>",
    "🏆🏆 emoji é", "1234567890 3.14 -5", "same text", "same text", "▁under▁score", "\x00\x01 control",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
