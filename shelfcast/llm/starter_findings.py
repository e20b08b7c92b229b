"""Synthetic labelled findings for training the secret scanner until a team has triaged its own.

Every value is generated from a hash of the row ID; none is a real credential.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import read_optional_table
from shelfcast.llm.credentials import DICTIONARY

# Text that can precede a value, grouped by the context it indicates.
PREFIXES_BY_CONTEXT = {
    "password": [
        "password=",
        "secret: ",
        "DB_PASS='",
        '"client_secret": "',
        'password = "',
        "<password>",
        "pwd => '",
        "passphrase: ",
        "log in with the password ",
    ],
    "credential": [
        'api_key = "',
        "Authorization: Bearer ",
        "export ACCESS_TOKEN=",
        "the token is ",
        "key: ",
        "<apiKey>",
        "https://host.test/v1?auth=",
        "&access_token=",
    ],
    "login": ["postgres://admin:", 'url = "redis://:', "clone https://deploy:"],
    "identifier": [
        "commit ",
        "sha256: ",
        'checksum = "',
        "request_id=",
        'ETag: "',
        "md5 ",
        "uuid: ",
        "image/png;base64,",
        "your order number is ",
        "playlist ",
        "Tracking: ",
    ],
    "address": [
        "https://docs.",
        "see www.",
        "https://video.test/watch?v=",
        "&list=",
        'href="https://cdn.',
    ],
    "neutral": [
        "",
        "and then we saw ",
        "name = ",
        'title: "',
        "as described in ",
        "Note: ",
        "| ",
        "result=",
    ],
}
CONTEXTS = [*PREFIXES_BY_CONTEXT, "password", "credential"]
SUFFIXES = [
    "",
    '"',
    " and so on",
    ", which",
    "\nNext line",
    " write to info@example.org",
]
PATHS = [
    "",
    "web",
    "src/main.py",
    "config/app.yaml",
    ".env",
    "package-lock.json",
    "docs/guide.md",
    "tests/data.py",
]
API_KEY_PREFIXES = ["AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "eyJ"]
PLACEHOLDERS = [
    "your_api_key_here",
    "xxxxxxxxxxxxxxxxxxxx",
    "${ACCESS_TOKEN}",
    "changeme",
    "********",
    "[SECRET]",
]
SHORT_WORDS = [
    "a",
    "the",
    "yes",
    "no",
    "None",
    "int",
    "str",
    "C",
    "This",
    "Optional",
    "required",
    "0",
    "1",
    "{",
    "[]",
]
PROMPTS = [
    "Enter your password",
    "Forgot it?",
    "Must not be empty.",
    "Invalid or expired",
]
SPECIAL_CHARS = ["", "!", "#7", "$%*", ";", "&", ":", "@", ",", "^", "-", "_", "?"]


def load_labelled_findings(spark: SparkSession, source: str) -> DataFrame:
    """Load the ``secret_findings`` table from ``source``, falling back to synthetic findings if it is missing."""
    findings = read_optional_table(spark, source, "secret_findings")
    return generate_synthetic_findings(spark) if findings is None else findings


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Generate ``value, before, after, path, is_secret`` rows that combine each value type with each context.

    Keys in a provider-specific format are secrets in any context. Other random strings are secrets in a credential
    context; long ones also count in config files, unless they are part of a URL or marked as an identifier. Variable
    names, paths and prompts are never secrets, nor are values next to the word "example" in tests and documentation.
    """
    digest = F.col("digest")
    alnum = F.col("mixed")
    letters = F.col("letters")
    context, path = F.col("place"), F.col("path")
    base_df = (
        spark.range(num_rows, numPartitions=1)
        .withColumns(
            {
                "digest": F.sha2(F.col("id").cast("string"), 512),
                "place": _random_choice("place", CONTEXTS),
            }
        )
        .withColumn(
            "mixed", F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", "")
        )
        .withColumn(
            "letters",
            F.left(
                F.regexp_replace(F.lower(alnum), "[0-9]", ""),
                8 + _random_index("letters", 20),
            ),
        )
        .withColumn("path", _random_choice("path", PATHS))
    )
    hex_value = F.left(digest, 16 + _random_index("hex", 49))
    word = F.right(letters, 4 + _random_index("short", 4))
    words = [_random_choice(f"word {index}", DICTIONARY) for index in range(4)]
    chunks = [
        F.substring(alnum, 20 * index + 1, 2 + _random_index(f"chunk {index}", 8))
        for index in range(3)
    ]
    pem_block = F.format_string(
        "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----", F.repeat(alnum, 8)
    )

    before = F.coalesce(
        *[
            F.when(context == name, _random_choice("before", prefixes))
            for name, prefixes in PREFIXES_BY_CONTEXT.items()
        ]
    )
    is_credential = context.isin("password", "credential", "login")
    always = F.lit(True)
    never = F.lit(False)
    is_password = (context == "login") | (
        (context == "password") & before.rlike("""[="'>]$""")
    )
    is_credential_or_config = is_credential | (
        (context == "neutral") & path.rlike("config|env")
    )
    variants = [
        (F.concat(F.lit("AKIA"), F.upper(F.left(alnum, F.lit(16)))), always),
        (
            F.concat(
                _random_choice("start", API_KEY_PREFIXES),
                F.left(alnum, 20 + _random_index("key", 30)),
            ),
            always,
        ),
        (pem_block, always),
        (F.left(alnum, 20 + _random_index("random", 45)), is_credential_or_config),
        (
            F.concat(
                F.left(alnum, 9 + _random_index("random", 25)),
                _random_choice("sign", ["/", "+", "-"]),
                *chunks,
            ),
            is_credential,
        ),
        (hex_value, is_credential),
        (F.upper(hex_value), is_credential),
        (
            F.regexp_replace(
                digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
            is_credential,
        ),
        (
            F.concat(
                chunks[0],
                _random_choice("sign", SPECIAL_CHARS),
                chunks[1],
                _random_choice("other sign", SPECIAL_CHARS),
                chunks[2],
            ),
            is_credential,
        ),
        (
            F.concat(
                F.left(alnum, 8 + _random_index("password", 12)),
                _random_choice("sign", SPECIAL_CHARS),
            ),
            is_credential,
        ),
        (
            F.concat(
                F.when(_random_index("case", 2) == 0, word).otherwise(F.initcap(word)),
                _random_index("digits", 100),
            ),
            is_credential,
        ),
        (
            F.concat(
                letters,
                _random_index("digits", 10_000),
                _random_choice("sign", SPECIAL_CHARS),
            ),
            is_credential,
        ),
        (letters, is_credential),
        (F.upper(letters), is_credential),
        (word, is_password),
        (
            F.concat_ws(" ", word, F.left(letters, F.lit(6)), F.reverse(word)),
            is_password,
        ),
        (
            F.left(
                F.regexp_replace(digest, "[a-f]", ""), 1 + _random_index("number", 23)
            ),
            never,
        ),
        (_random_choice("placeholder", PLACEHOLDERS), never),
        (_random_choice("plain", SHORT_WORDS + PROMPTS + DICTIONARY[::4]), never),
        (
            F.concat(
                words[0],
                *map(F.initcap, words[1:]),
                _random_choice("suffix", ["", "2", "V1"]),
            ),
            never,
        ),
        (
            F.concat(
                word,
                _random_choice("sign", [".", "_"]),
                words[0],
                _random_choice("suffix", ["", "(", "()", "["]),
            ),
            never,
        ),
        (F.upper(F.concat_ws("_", *words)), never),
        (
            F.concat_ws(
                "/",
                _random_choice("root", ["", "lib", "https:/"]),
                *words[:2],
                F.concat(word, _random_index("file", 99)),
            ),
            never,
        ),
        (F.concat_ws("-", letters, words[0], _random_index("year", 2030)), is_password),
    ]
    variant_array = F.array(
        *[
            F.struct(value.alias("value"), label.alias("secret"))
            for value, label in variants
        ]
    )
    after = F.when(context == "login", "@db.test/main").otherwise(
        _random_choice("after", SUFFIXES)
    )
    is_example = path.rlike("^(docs|tests)/") & F.col("after").contains("example")
    variant = variant_array[_random_index("kind", len(variants))]
    findings = base_df.select(variant, before, after, path).toDF(
        "kind", "before", "after", "path"
    )
    is_secret = F.col("kind.secret") & ~is_example
    return findings.select(
        "kind.value", "before", "after", "path", is_secret.alias("is_secret")
    )


def _random_index(salt: str, num_choices: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_choices)).cast("int")


def _random_choice(salt: str, choices: list[str]) -> Column:
    return F.split(F.lit("\0".join(choices)), "\0")[_random_index(salt, len(choices))]
