"""Labelled examples for bootstrapping the secret scanner and URL filter before a team has its own labels.

All examples are synthetic, generated from publicly documented formats with a fixed seed. None is a real credential
or site.
"""

from __future__ import annotations

import base64
import json
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Words common in benign identifiers, paths and site names.
BENIGN_WORDS = """
    about account archive article book building business city client community config contact cooking course data
    default design docs education engineering event example factory family forum garden guide health help hiking
    history home index journal learning library local manager market morning museum music nature network news office
    open people photo project query reading recipe report request research school science search service shop sport
    station story support system table team the theatre training travel university value version weather wiki window
    with world zone
""".split()
# Words common in gambling, pharmacy spam, adult, piracy, get-rich-quick, advertising and fraud sites.
BLOCKED_WORDS = """
    ads adult bet bets betting bonus casino cheap clickbait crack escort free gamble jackpot keygen loans lottery
    malware payday pharma phish pills poker popup porn replica roulette scam slots spam torrent tracker viagra warez
    win xxx
""".split()
_ALPHANUMERIC = string.ascii_letters + string.digits


def starter_credentials(per_format: int = 200) -> list[tuple[str, str, bool]]:
    """Generate (format, value, is_secret) rows of credentials, with long benign strings as negative examples."""
    rng = random.Random(0)

    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_words() -> list[str]:
        words = rng.choices(BENIGN_WORDS, k=rng.randint(2, 6))
        return [
            word
            + (random_string(string.digits, 1, 2, 4) if rng.random() < 0.15 else "")
            for word in words
        ]

    def random_jwt() -> str:
        parts = {"alg": rng.choice(["HS256", "RS256"]), "typ": "JWT"}, {
            rng.choice(["sub", "iss"]): random_words()[0]
        }
        encoded = [
            base64.urlsafe_b64encode(json.dumps(part, separators=(",", ":")).encode())
            for part in parts
        ]
        return ".".join(
            [
                *(part.decode().rstrip("=") for part in encoded),
                random_string(_ALPHANUMERIC + "-_", 43),
            ]
        )

    def random_mixed_name() -> str:
        variants = [
            (word, word.title(), word.upper(), random_string(string.digits, 1, 2, 4, 8))
            for word in random_words()
        ]
        parts = [rng.choices(options, weights=(4, 2, 1, 1))[0] for options in variants]
        return "".join(part + rng.choice("-_./+") for part in parts)[:-1]

    secret_generators = {
        "cloud_key_id": lambda: rng.choice(["AKIA", "ASIA"])
        + random_string(string.ascii_uppercase + "234567", 16),
        "cloud_api_key": lambda: "AIza" + random_string(_ALPHANUMERIC + "-_", 35),
        "repository_token": lambda: f"gh{rng.choice('pousr')}_{random_string(_ALPHANUMERIC, 36)}",
        "chat_token": lambda: "-".join(
            [
                "xox" + random_string("bp", 1),
                random_string(string.digits, 11, 12),
                random_string(string.digits, 12, 13),
                random_string(_ALPHANUMERIC, 24),
            ]
        ),
        "payment_key": lambda: f"{rng.choice('sr')}k_{rng.choice(['live', 'test'])}_{random_string(_ALPHANUMERIC, 24, 32)}",
        "web_token": random_jwt,
        "lower_hex_key": lambda: random_string("0123456789abcdef", 32, 40, 64),
        "upper_hex_key": lambda: random_string("0123456789ABCDEF", 32, 40, 64),
        "base64_key": lambda: base64.b64encode(
            rng.randbytes(rng.choice([24, 30, 32]))
        ).decode(),
        "url_safe_key": lambda: random_string(_ALPHANUMERIC + "-_", 32, 43),
    }
    benign_generators = {
        "word": lambda: rng.choice([str.lower, str.title])(
            random_string(string.ascii_lowercase, *range(4, 40))
        ),
        "capitals": lambda: random_string(string.ascii_uppercase, *range(4, 40)),
        "number": lambda: rng.choice(["", ".", "-"]).join(
            random_string(string.digits, *range(1, 9)) for _ in random_words()
        ),
        "camel_case": lambda: rng.choice(["", "get", "is"])
        + "".join(map(str.title, random_words())),
        "joined_words": lambda: rng.choice("-_./").join(random_words()),
        "constant": lambda: rng.choice("-_./").join(random_words()).upper(),
        "path": lambda: "/"
        + "".join(word + rng.choice("///-_.") for word in random_words())
        + random_words()[0],
        "ruler": lambda: random_string(
            rng.choice(["_", "/", "+-", "_-.", "_-./+="]), *range(4, 40)
        ),
        "mixed_name": random_mixed_name,
        "uuid": lambda: rng.choice([str.lower, str.upper])(
            str(uuid.UUID(bytes=rng.randbytes(16), version=4))
        ),
    }
    return [
        (name, generate(), name in secret_generators)
        for name, generate in (secret_generators | benign_generators).items()
        for _ in range(per_format)
    ]


def starter_urls(spark: SparkSession, count: int = 2000) -> DataFrame:
    """Generate (url, blocked) rows. Both classes share prefixes, suffixes and path structure; only the words differ."""
    rng, rows = random.Random(0), []

    def random_benign_word() -> str:
        synthetic_word = "".join(
            rng.choice(BENIGN_WORDS)[:3] for _ in range(rng.randint(2, 3))
        )
        return rng.choice([synthetic_word, rng.choice(BENIGN_WORDS)])

    def random_name(use_blocked_words: bool) -> str:
        parts = [
            rng.choice(BLOCKED_WORDS) if use_blocked_words else random_benign_word()
        ]
        second_word = (
            rng.choice(BLOCKED_WORDS)
            if use_blocked_words and rng.random() < 0.6
            else random_benign_word()
        )
        parts += [second_word] * rng.randint(0, 1)
        return rng.choice(["-", ""]).join(rng.sample(parts, len(parts)))

    for index in range(count):
        is_blocked = index % 3 == 0
        has_blocked_path = is_blocked and rng.random() < 0.25
        prefix = rng.choice(["", "", "www.", "m.", "blog."])
        suffix = rng.choice(
            ["example", "test", "example.com", "example.net", "example.org"]
        )
        folder = rng.choice(
            ["", "en/", "de/", "fr/", "es/", f"{random_benign_word()}/"]
        )
        page = (
            random_name(has_blocked_path)
            if has_blocked_path or rng.random() < 0.5
            else str(rng.randrange(10_000))
        )
        url = f"https://{prefix}{random_name(is_blocked and not has_blocked_path)}.{suffix}/{folder}{page}{rng.choice(['', '/', '.html'])}"
        rows.append({"url": url, "blocked": is_blocked})
    rows_array = from_json(
        lit(json.dumps(rows)), "array<struct<url: string, blocked: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows_array))
