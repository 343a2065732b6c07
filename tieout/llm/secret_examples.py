"""Generate secret tagger training data by inserting synthetic credentials and hard negatives into corpus text.

Every value is randomly generated here. None is, or is derived from, a real credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_PUNCTUATION = "!#$%&*+-?@^_~"
_LEETSPEAK_TABLE = str.maketrans("aeios", "@310$")

# Publicly documented prefixes of access tokens.
_TOKEN_PREFIXES = "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- hf_ npm_ sk- sk_live_ sk_test_ xoxb- xoxp-".split()

# Config keys that hold secrets, followed by keys that hold non-secret values.
_SECRET_NAMES = (
    "access_token api-key api_key apiKey auth auth_token client_secret credentials db_pass db_password key pass "
    "passphrase passwd password private_key pwd secret secret_access_key secret_key token"
).split()
_NON_SECRET_NAMES = "color date email file format host id label mode name path port region size title type url user".split()

_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{} {}",
)
_SENTENCE_TEMPLATES = ("the {} is {}", "my {} is {}", "use {} {}", "with {} {}")
_KEY_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    '"{}"',
    "Authorization: Bearer {}",
    "https://api.example.com/v1?key={}&page=2",
)
_PASSWORD_TEMPLATES = (
    "postgres://app:{}@db.example.com:5432/main",
    "https://admin:{}@example.org/",
)
_NON_SECRET_TEMPLATES = ("{}", "{}", "({})", 'src="{}"', '"integrity": "{}"')
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "${VALUE}",
    "<hidden>",
    "********",
    "required",
    "missing",
    "os.environ",
)
_PROSE_WORDS = "the report is on the table and we read it again before the next meeting with our team in the morning".split()

# Matches corpus words that could be real credentials and so cannot be used as non-secret context.
_POSSIBLE_SECRET_PATTERN = re.compile(r"[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]|[=:]|\S{40}")


class _ExampleGenerator:
    def __init__(self, excerpts: Sequence[str], seed: int):
        self.random = random.Random(seed)
        filtered_excerpts = (
            [
                word
                for word in excerpt.split(" ")
                if not _POSSIBLE_SECRET_PATTERN.search(word)
            ]
            for excerpt in excerpts
        )
        self.carriers = [
            words for words in filtered_excerpts if any(map(str.strip, words))
        ] or [_PROSE_WORDS]

    def draw(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.random.choices(
                alphabet, k=self.random.randint(min_length, max_length or min_length)
            )
        )

    def word(self) -> str:
        return self.random.choice(_PROSE_WORDS + _NON_SECRET_NAMES)

    def name(self, names: Sequence[str]) -> str:
        return self.random.choice([str, str, str.upper, str.capitalize])(
            self.random.choice(names)
        )

    def key(self) -> str:
        digits = string.digits
        factories = (
            lambda: self.random.choice(_TOKEN_PREFIXES)
            + self.draw(_ALPHANUMERIC, 20, 48),
            lambda: f"xoxb-{self.draw(digits, 11)}-{self.draw(digits, 12)}-{self.draw(_ALPHANUMERIC, 24)}",
            lambda: self.draw(_ALPHANUMERIC, 18, 64),
            lambda: self.draw(_URL_SAFE, 24, 64),
            lambda: self.draw(string.ascii_uppercase + digits, 20, 32),
            lambda: self.draw(string.ascii_lowercase + digits, 24, 40),
            lambda: self.draw(self.random.choice([_HEX, _HEX.upper()]), 24, 64),
            lambda: self.draw(_BASE64, 30, 64) + self.draw("=", 0, 2),
            lambda: f"eyJ{self.draw(_URL_SAFE, 17, 33)}.eyJ{self.draw(_URL_SAFE, 30, 80)}.{self.draw(_URL_SAFE, 43)}",
        )
        return self.random.choice(factories)()

    def password(self) -> str:
        factories = (
            lambda: (self.word() + self.word()).capitalize()
            + self.draw(string.digits, 1, 4)
            + self.draw("!#$", 0, 1),
            lambda: self.word() + self.word() + self.draw(string.digits, 1, 4),
            lambda: self.draw(_ALPHANUMERIC, 8, 18),
            lambda: self.draw(_ALPHANUMERIC, 3, 8)
            + self.draw("!#$%*_-", 1)
            + self.draw(_ALPHANUMERIC, 4, 8),
            lambda: self.draw(_HEX, 12, 22),
        )
        return self.random.choice(factories)()

    def punctuated_password(self) -> str:
        factories = (
            lambda: self.draw(_ALPHANUMERIC, 2, 5),
            lambda: self.name(_NON_SECRET_NAMES).translate(_LEETSPEAK_TABLE),
        )
        make_part = self.random.choice(factories)
        body = "".join(
            make_part() + self.draw(_PUNCTUATION, 1)
            for _ in range(self.random.randint(2, 4))
        )
        return body + self.random.choice(
            [make_part(), self.draw(string.digits, 1, 4), ""]
        )

    def secret(self) -> tuple[str, str]:
        """Return a template with a ``{}`` placeholder, and the secret to insert there."""
        random_value = self.random.random()
        if random_value < 0.6:
            template = self.random.choice(_ASSIGNMENT_TEMPLATES + _SENTENCE_TEMPLATES)
            make_secret = self.random.choice(
                [self.key, self.password, self.punctuated_password]
            )
            return template.format(self.name(_SECRET_NAMES), "{}"), make_secret()
        if random_value < 0.7:
            return self.random.choice(_PASSWORD_TEMPLATES), self.password()
        return self.random.choice(_KEY_TEMPLATES), self.key()

    def look_alike(self) -> str:
        digits = string.digits
        factories = (
            lambda: "-".join(self.draw(_HEX, size) for size in (8, 4, 4, 4, 12)),
            lambda: f"{self.word()}.{self.draw(digits, 1, 3)}@{self.word()}{self.draw(digits, 0, 2)}.example.com",
            lambda: f"https://example.org/{self.word()}/{self.draw(digits, 2, 8)}/{self.word()}-{self.word()}.html",
            lambda: f"http://{self.word()}.example.net:{self.draw(digits, 4)}/{self.word()}?id={self.draw(digits, 5)}",
            lambda: f"/usr/{self.word()}/{self.word()}_{self.word()}{self.draw(digits, 0, 2)}.txt",
            lambda: ".".join(
                self.draw(digits, 1, 3) for _ in range(self.random.randint(2, 4))
            ),
            lambda: f"+1 ({self.draw(digits, 3)}) 555-{self.draw(digits, 4)}",
            lambda: f"20{self.draw(digits, 2)}-05-17T08:{self.draw(digits, 2)}:00Z",
            lambda: self.word()
            + "".join(
                self.word().capitalize() for _ in range(self.random.randint(1, 5))
            ),
            lambda: self.random.choice("_-").join(
                self.name(_NON_SECRET_NAMES) for _ in range(self.random.randint(2, 5))
            ),
            lambda: self.name([self.draw(string.ascii_lowercase, 12, 44)]),
            lambda: self.name([self.draw(string.ascii_lowercase + "äéñóü", 12, 36)]),
            lambda: self.name(["".join(filter(str.isalpha, self.prose(8)))]),
            lambda: self.name(_NON_SECRET_NAMES) + self.draw(digits, 1, 4),
            lambda: self.draw(digits, 1, 19),
            lambda: self.draw("#", 0, 1) + self.draw(_HEX, 6, 8),
        )
        return self.random.choice(factories)()

    def public_identifier(self) -> str:
        """Return a high-entropy non-secret value whose context identifies it as a URL, checksum or inline image."""
        host = f"{self.random.choice(['https://', 'https://www.', 'http://', 'www.'])}{self.word()}.example.com"
        digest = f"sha{self.random.choice([256, 384, 512])}-{self.draw(_BASE64, 43, 86)}{self.draw('=', 0, 2)}"
        data_uri = f"data:image/{self.word()};base64,{self.draw(_BASE64, 40, 400)}{self.draw('=', 0, 2)}"
        factories = (
            lambda: f"{host}/{self.word()}?{self.draw(string.ascii_lowercase, 1, 3)}={self.draw(_URL_SAFE, 8, 34)}",
            lambda: f"{host}/{self.word()}/{self.draw(_URL_SAFE, 10, 44)}/{self.word()}",
            lambda: f"{host}/{self.draw(_ALPHANUMERIC, 7, 30)}",
            lambda: digest,
            lambda: data_uri,
        )
        return self.random.choice(_NON_SECRET_TEMPLATES).format(
            self.random.choice(factories)()
        )

    def decoy(self) -> str:
        random_value = self.random.random()
        template = self.random.choice(_ASSIGNMENT_TEMPLATES + _SENTENCE_TEMPLATES)
        if random_value < 0.1:
            return template.format(
                self.name(_SECRET_NAMES), self.random.choice(_PLACEHOLDERS)
            )
        if random_value < 0.3:
            return self.random.choice(_SENTENCE_TEMPLATES).format(
                self.name(_SECRET_NAMES), self.prose(4) or self.word()
            )
        if random_value > 0.8:
            return self.public_identifier()
        return (
            template.format(self.name(_NON_SECRET_NAMES), self.look_alike())
            if random_value < 0.5
            else self.look_alike()
        )

    def prose(self, max_words: int) -> str:
        words = self.random.choice(self.carriers)
        start = self.random.randrange(len(words))
        return " ".join(words[start : start + self.random.randint(0, max_words)])

    def example(self) -> tuple[str, int, int]:
        is_config_file = self.random.random() < 0.3
        separator = "\n" if is_config_file else " "
        before, after = (
            [
                (
                    self.decoy()
                    if is_config_file or self.random.random() < 0.2
                    else self.prose(12)
                )
                for _ in range(count)
            ]
            for count in self.random.choices((0, 1, 1, 2), k=2)
        )
        template, secret = self.secret() if self.random.random() < 0.7 else ("{}", "")
        prefix, suffix = template.split("{}")
        suffix += "" if is_config_file else self.random.choice(["", "", "", ".", ","])
        head = separator.join([*before, prefix])
        tail = separator.join([suffix, *after])
        return (
            head + secret + tail,
            len(head.encode()),
            len(head.encode()) + len(secret),
        )


def generate_secret_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, int, int]]:
    """Generate texts from the excerpts, each with the byte span of its single secret (empty if it has none)."""
    generator = _ExampleGenerator(excerpts, seed)
    return (generator.example() for _ in range(count))
