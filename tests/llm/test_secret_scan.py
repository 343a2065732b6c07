"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib

import numpy as np
import pyarrow as pa

from tests.llm.plain import documents, prose, find_rule_spans
from tests.support import create_df
from tieout.llm.secret_examples import generate_secret_examples
from tieout.llm.secret_scan import TAGGED, find_secrets, redact_secrets
from tieout.llm.texts import TextBatch

HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Xw2LmZ9vTb4RkN8sYd1HcJ6pGf3EaU"


def test_rule_spans_match_reference_patterns(spark, tagger):
    texts = [
        *(
            None,
            "",
            HEX,
            HEX[1:],
            FAKE_ACCESS_KEY,
            FAKE_ACCESS_KEY[:-1],
            f"AKIA{FAKE_ACCESS_KEY}",
            "token=12345",
            "token:token:abcdefg",
        ),
        *(
            f"é😀 API_KEY\" : '{HEX}' and Passwd={FAKE_ACCESS_KEY}",
            "to\u212aen=abcdefg",
            "secret\n=abcdefg",
        ),
    ]
    for row in find_secrets(documents(spark, enumerate(texts)), tagger).collect():
        assert [
            tuple(span) for span in row.secrets if span.kind != TAGGED
        ] == find_rule_spans(row.text)


def test_tagger_detects_secrets_missed_by_rules(spark, tagger):
    secret_by_template = {
        "Café 😀 Authorization: Bearer {} was sent.": HIGH_ENTROPY_TOKEN,
        "He pasted {} into the chat.": f"ghp_{HIGH_ENTROPY_TOKEN}",
        "Connect to postgres://app:{}@db.example.com/main first.": "Tr4in9Wheel7",
        "As I said, the password is {} for now.": "Sunflower82",
    }
    docs = documents(
        spark,
        enumerate(
            template.format(secret) for template, secret in secret_by_template.items()
        ),
    )
    detected = [
        [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in find_secrets(docs, tagger).collect()
    ]
    assert detected == [[(TAGGED, secret)] for secret in secret_by_template.values()]


def test_no_false_positives_on_secret_like_text(spark, tagger):
    texts = [
        "Write to ada.77@mail3.example.com or call +1 (555) 555-0100 about 192.168.0.12 and order 4068516892505468.",
        "The password is required, and the token was missing on 2021-03-04T10:00:00Z in version 2.10.3.",
        "Call getUserAccountSettings or read https://example.org/docs/2019/getting-started.html and /var/log/app2.txt.",
        "Die Donaudampfschifffahrtsgesellschaft hat den Auftrag 123e4567-e89b-12d3-a456-426614174000 storniert.",
        "これは日本語の長い文章で、空白がまったくありません。2020年に書かれました。",
    ]
    assert [
        row.secrets
        for row in find_secrets(documents(spark, enumerate(texts)), tagger).collect()
    ] == [[]] * 5


HAND_WRITTEN_SECRETS = {
    'password: "{}"': "p@ss!w0rd#2024",
    "db_password={}": "Xk9$mQ2@vL7!pR4",
    "SMTP_PASSWORD='{}'\nSMTP_PORT=587": "r&D?42(blue)Fox",
    '{{"user": "ann", "passwd": "{}"}}': "Gr33n&T3a?Cup",
    "Log in with the password {} and change it afterwards.": "W!nter@2031x",
    "mysql --user root --password {} shop": "h0use#Boat@9",
    "secret_key: {}": "u8*Kq^z2~Lm&5Rt",
    "user=ann&token={}&page=3": "Zk81mQp0Lw7Xc2Vb",
    "See https://maps.example.com/tiles?key={} for the map.": HIGH_ENTROPY_TOKEN,
    "REDIS=redis://default:{}@cache.example.net:6379": "n4Vq8sLk2Pz7",
}
HAND_WRITTEN_NON_SECRETS = [
    "Watch https://www.example.com/watch?v=dQ7w9Xg4WcZ before the lesson.",
    f"The minutes are at https://docs.example.com/document/d/1{HIGH_ENTROPY_TOKEN}_k-9ZpQ3xYv/edit now.",
    f'<script src="a.js" integrity="sha384-{HIGH_ENTROPY_TOKEN}/{HIGH_ENTROPY_TOKEN[::-1]}+x"></script>',
    f'<img alt="dot" src="data:image/png;base64,{"/".join([HIGH_ENTROPY_TOKEN, HIGH_ENTROPY_TOKEN[::-1]] * 30)}==">',
    f"background: url(data:image/gif;base64,{HIGH_ENTROPY_TOKEN}+{HIGH_ENTROPY_TOKEN[::-1]});",
    "Forgot your password? Write to help@example.org or ask Q&A!",
    "Our R&D team (est. 2019) met AT&T at 10:30; tickets cost $25.",
    "Short link: https://t.example/3xK9mQ2 (expires soon).",
    "The key is under the mat, and the secret is patience.",
    'name = "O\'Brien & Sons", contact = "sales@shop24.example.com"',
]


def test_fully_redacts_hand_written_secrets_and_preserves_other_text(spark, tagger):
    expected = {
        template.format(secret): template.format("[SECRET]")
        for template, secret in HAND_WRITTEN_SECRETS.items()
    }
    expected |= {text: text for text in HAND_WRITTEN_NON_SECRETS}
    redacted_df = redact_secrets(documents(spark, enumerate(expected)), tagger)
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    texts, starts, ends = zip(
        *generate_secret_examples(
            [prose(n, 40, "ka lo mi ne su") for n in range(50)], 2000, seed=1
        )
    )
    detected = set(tagger.spans(TextBatch.of(pa.array(texts))))
    expected = {
        (row, len(text.encode()[:start].decode()), len(text.encode()[:end].decode()))
        for row, (text, start, end) in enumerate(zip(texts, starts, ends))
        if start < end
    }
    assert len(detected & expected) > 0.95 * max(len(detected), len(expected))


def test_overlapping_secrets_merge_into_one_placeholder(spark, tagger):
    texts = {
        f'é token = "{HEX}" and {FAKE_ACCESS_KEY}.': 'é token = "[SECRET]" and [SECRET].',
        "clean": "clean",
        None: None,
    }
    redacted_df = redact_secrets(
        create_df(spark, "text string, n_chars long", [(text, 0) for text in texts]),
        tagger,
    )
    assert list(map(tuple, redacted_df.collect())) == [
        (text, text and len(text)) for text in texts.values()
    ]
