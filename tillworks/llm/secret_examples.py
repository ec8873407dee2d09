"""Synthetic labelled findings for bootstrapping a secret scanner before a team has reviewed findings of its own.

All values are randomly generated to match publicly documented key formats or likely false positives.
None is, or ever was, a real credential.
"""

import random
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.expressions import literal_dataframe

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Maps each provider's key prefix to the alphabet and length of the rest of the key.
API_KEY_FORMATS = {
    "AIza": (_BASE62 + "_-", 35),
    "AKIA": (_BASE32, 16),
    "ASIA": (_BASE32, 16),
    "eyJ": (_BASE62 + "_-", 120),
    "ghp_": (_BASE62, 36),
    "glpat-": (_BASE62, 20),
    "sk-": (_BASE62, 48),
    "sk_live_": (_BASE62, 24),
    "xoxb-": (_BASE62 + "-", 48),
}
PLACEHOLDER_WORDS = (
    "your",
    "here",
    "change",
    "insert",
    "dummy",
    "sample",
    "secret",
    "token",
    "key",
    "pass",
    "word",
)

_CREDENTIALS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
)
_IDENTIFIERS = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "uuid",
    "request_id",
    "id",
)
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', '": "', "='", "\t= ", ":  ", " => '")
_PATHS = (
    "",
    "web",
    "news",
    "src/app.py",
    "config/prod.yaml",
    ".env",
    "docs/setup.md",
    "tests/fixtures.py",
)


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], num_sets: int = 150, seed: int = 0
) -> DataFrame:
    """Generate `num_sets` findings of each kind, with surrounding text sampled from `words`."""
    generator = _ExampleGenerator(random.Random(seed), words)
    return literal_dataframe(
        spark,
        (finding for _ in range(num_sets) for finding in generator.findings()),
        FINDING_SCHEMA,
    )


class _ExampleGenerator:
    def __init__(self, source: random.Random, words: Sequence[str]) -> None:
        self._random, self._words = source, words

    def findings(self) -> Iterator[dict]:
        for is_secret, examples in (
            (True, self._secrets()),
            (False, self._look_alikes()),
        ):
            for left_context, candidate in examples:
                yield self._finding(
                    left_context,
                    candidate,
                    self._prose(),
                    self._one(*_PATHS),
                    is_secret,
                )
        # A password is not a secret when both the path and the trailing text mark it as a dummy value.
        dummy_password = self._text(string.ascii_lowercase + string.digits, 6, 10)
        yield self._finding(
            self._assigning(_CREDENTIALS),
            dummy_password,
            "# dummy",
            self._one(*_PATHS[-2:]),
            False,
        )
        left_context, secret = self._one(*self._secrets())
        yield self._finding(
            left_context,
            secret,
            self._one("at example.com", "for example"),
            self._one(*_PATHS[:-2]),
            True,
        )

    def _finding(
        self, left_context: str, candidate: str, after: str, path: str, is_secret: bool
    ) -> dict:
        before = f"{self._prose()} {left_context}"
        return {
            "candidate": candidate,
            "before": before,
            "after": f" {after}",
            "path": path,
            "is_secret": is_secret,
        }

    def _secrets(self) -> Iterator[tuple[str, str]]:
        for left_context in ("", self._assigning(self._words), self._identifying()):
            prefix, (alphabet, length) = self._one(*API_KEY_FORMATS.items())
            yield left_context, prefix + self._text(alphabet, length, length)
            # The shortest keys may contain no digits, which makes them the hardest to distinguish from words.
            yield left_context, self._one("AKIA", "ASIA") + self._text(
                self._one(_BASE32, string.ascii_uppercase), 16, 16
            )
        yield self._one("", "Bearer "), self._text(_BASE62 + "+/", 32, 64)
        yield self._assigning(_CREDENTIALS), self._text(
            self._one(_HEX, _HEX.upper()), 12, 64
        )
        yield self._assigning(_CREDENTIALS), self._text(
            self._one(_HEX[:11], _HEX[8:]), 12, 24
        )
        yield self._assigning(_CREDENTIALS), self._text(
            _BASE62 + self._one("", "!#%&*"), 8, 40
        )
        yield self._assigning(_CREDENTIALS), self._joined(
            "", 1, 2
        ).title() + self._text(string.digits + "!", 2, 5)
        punctuated = self._one(*"()[]{},; ").join(
            self._text(_BASE62 + self._one("", "!#(),;"), 3, 8) for _ in range(2)
        )
        yield self._assigning(_CREDENTIALS), punctuated + self._text(
            string.digits, 1, 2
        )

    def _look_alikes(self) -> Iterator[tuple[str, str]]:
        for convert_case in (str.lower, str.capitalize, str.upper):
            yield "", convert_case(self._joined("", 4, 8))
            yield "", convert_case(self._text(string.ascii_lowercase, 16, 30))
        yield "", self._joined(" ", 4, 6).title().replace(" ", "")
        yield "", self._joined(self._one("_", "-", "/"), 4, 6) + self._text(
            string.digits, 0, 4
        )
        yield self._one("", self._assigning(self._words)), self._text(
            string.digits + self._one("", "-"), 16, 24
        )
        yield self._assigning(self._words), self._joined(self._one("", ".", "/"), 2, 4)
        yield self._identifying(), self._text(_HEX, 16, 64)
        yield self._one("", self._assigning(_IDENTIFIERS)), "-".join(
            self._text(_HEX, n, n) for n in (8, 4, 4, 4, 12)
        )
        placeholder = self._one("", "_", "-").join(
            self._random.sample(PLACEHOLDER_WORDS, self._one(2, 3))
        )
        yield self._assigning(_CREDENTIALS), self._one(placeholder, placeholder.upper())
        yield self._assigning(_CREDENTIALS), self._text(
            self._one("x", "X", "*", "0"), 6, 32
        )
        name = self._joined(self._one("_", "."), 1, 3)
        argument = self._one(placeholder, placeholder.upper())
        code = self._one(
            f"{name}({argument})",
            f"{name}[{argument}]",
            f"get_{name}()",
            f"${{{argument}}}",
        )
        yield self._assigning(_CREDENTIALS), code
        sentence = self._joined(
            self._one(" ", " ", ", "), 2, 12
        ).capitalize() + self._one("", ".")
        yield self._assigning(self._one(_CREDENTIALS, self._words)), sentence
        yield self._assigning(
            self._words
        ), f"{sentence} {self._text(self._one(_HEX, _BASE62), 1, 40)}"
        yield self._assigning(
            self._words
        ), f"https://{self._joined('.', 2, 3)}/{self._text(_BASE62 + '/', 0, 20)}"
        yield self._assigning(self._words), self._one(*",; ").join(
            self._text(_HEX, 1, 4) for _ in range(4)
        )

    def _one(self, *choices):
        return self._random.choice(choices)

    def _text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _joined(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _prose(self) -> str:
        return self._joined(" ", 0, 3)

    def _assigning(self, names: Sequence[str]) -> str:
        return self._one(*names) + self._one(*_ASSIGNMENTS)

    def _identifying(self) -> str:
        return self._one(self._assigning(_IDENTIFIERS), f"{self._one(*_IDENTIFIERS)} ")
