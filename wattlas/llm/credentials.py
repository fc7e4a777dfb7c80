"""Detect and redact passwords, keys and tokens in documents.

High-recall regexes extract candidates, most of which are checksums, identifiers or placeholders. A
random forest classifies them using their length, character transitions and dictionary coverage, the
document's path and the neighbouring words. It is trained on labelled findings with Spark ML. The
trees are then serialised to the tasks as arrays, so a scan is a single pass without a shuffle.
"""

import json
import math
import os
import random
import re
import string
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlas.sources.storage import new_work_dir

# "Password" and "is" in French, German and Spanish.
NON_ENGLISH_PASSWORD_PATTERN = (
    r"(?i:mot[ _-]de[ _-]passe|passwort|kennwort|contrase[nñ]a)"
)
NON_ENGLISH_IS_PATTERN = "est|ist|lautet|es"
PASSWORD_PATTERN = (
    rf"(?:{NON_ENGLISH_PASSWORD_PATTERN}|(?i:pass(?:word|wd|phrase|code)?|pwd))"
)
KEYWORD_PATTERN = rf"(?:{PASSWORD_PATTERN}|(?i:secret|token|key|auth|credentials?))"

# The prefix of a value: an assignment, an attribute, a command-line flag, a header, or prose.
VALUE_PREFIX_PATTERN = "|".join(
    [
        rf"""{KEYWORD_PATTERN}["']?\]?[ \t\xa0\u202f]*(?::=|=>|={{1,3}}|:)""",
        rf"""{KEYWORD_PATTERN}["'][ \t]+value=""",
        rf"(?<![\w-])--?[\w-]*?{KEYWORD_PATTERN}[ \t](?![ \t]*-)",
        r"Bearer[ \t]|(?<=: )Basic[ \t]",
        rf"{PASSWORD_PATTERN} (?:is|{NON_ENGLISH_IS_PATTERN}):?[ \t]",
    ]
)
# Commands, directives, statements and calls in which a password is identified by position alone.
ARGUMENTS_PATTERN = r"(?:[ \t]++[^\s;|&]++){0,20}?[ \t]++"
COMMAND = "|".join(
    [
        rf"\b(?:mariadb|mysql(?:admin|dump)?){ARGUMENTS_PATTERN}-p(?![ \t])",
        rf"""\bcurl{ARGUMENTS_PATTERN}(?:-u|--user)[ \t]++[^\s:]++:(?![ \t])""",
        r"\bsshpass[ \t]++-p",
        r"\b(?:masterauth|requirepass)[ \t]",
        r"\bmachine\s++\S++\s++login\s++\S++\s++password[ \t]",
        r"(?:\bIDENTIFIED(?: WITH \w++)? BY|' identified by|\bPASSWORD)[ \t](?=')",
        r"""(?:\.auth|\bset_?[Pp]assword)\((?=["'])""",
    ]
)
COMMAND_PREFIX_PATTERN = re.compile(rf"""(?:{COMMAND})[ \t]*+(?=["']?\Z)""")
QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}((?:[^{quote}\\\n]|\\.)++){quote}" for quote in "\"'"
)
PASSPHRASE_PATTERN = r"[^\W\d_]++(?: [^\W_]++)++[!?]?"
# An unquoted value ends at whitespace, at the next setting, or at a closing delimiter.
UNQUOTED_VALUE_PATTERN = (
    r"""(?:(?![;&,]\w{3,}=|</|["'][>,;)}\]]|["',;]{1,3}(?:\s|$))\S)++"""
)
VALUE_PATTERN = (
    rf"""[ \t]*+(?:{QUOTED_VALUE_PATTERN}|["']?+({UNQUOTED_VALUE_PATTERN}))"""
)

# The headers before a private key's body. In JSON and source code, their line breaks are escaped.
KEY_HEADER_PATTERN = r"[A-Z][A-Za-z-]*: [^\n\\]{0,200}(?:\n|\\[nr])"
KEY_ARMOUR_PATTERN = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:\s|\\[nr]|{KEY_HEADER_PATTERN})*"
)

# Candidate patterns. Each match captures exactly one group, the secret value.
DELIMITED_SECRET_PATTERNS = [
    rf"{KEY_ARMOUR_PATTERN}([A-Za-z0-9+/=][A-Za-z0-9+/=\s\\]*)",
    r"://[^\s/:@]*:([^\s/@]+)@",
]
COMMAND_SECRET_PATTERNS = [rf"(?:{COMMAND}){VALUE_PATTERN}"]
NAMED_SECRET_PATTERNS = [
    # An unquoted multi-word passphrase matches only if the setting is on its own line.
    rf"(?m:^[ \t]*+(?:export )?[\w.-]*?{PASSWORD_PATTERN}[ \t]*[:=][ \t]*({PASSPHRASE_PATTERN})[ \t\r]*(?:#|$))",
    rf"{KEYWORD_PATTERN}>[ \t]*+([^<>\s](?:[^<>\n]*[^<>\s])?)[ \t]*</",
    rf"(?:{VALUE_PREFIX_PATTERN}){VALUE_PATTERN}",
]
# Without a preceding keyword, only a long token can be distinguished from an ordinary word.
GENERIC_SECRET_PATTERNS = [r"([A-Za-z0-9+/_-]{20,}={0,2})"]
CANDIDATE_PATTERNS = [
    re.compile("|".join(patterns))
    for patterns in (
        DELIMITED_SECRET_PATTERNS,
        COMMAND_SECRET_PATTERNS,
        NAMED_SECRET_PATTERNS,
        GENERIC_SECRET_PATTERNS,
    )
]
# Prefilter: a text that matches none of these has no candidates.
EXTRA_KEYWORD_PATTERN = "Bearer|: Basic|curl|mariadb|mysql|IDENTIFIED|identified by"
PREFILTER_PATTERN = "|".join(
    [
        KEYWORD_PATTERN,
        EXTRA_KEYWORD_PATTERN,
        DELIMITED_SECRET_PATTERNS[1],
        *GENERIC_SECRET_PATTERNS,
    ]
)

# Words that are common in identifiers and placeholders, but not in passwords.
CODE_WORDS = """
    access account admin api app args auth base bool build cache change class client code com config
    content context create data default delete demo dev dummy empty enter env environ error event
    example factory fake false field file form get handler hash here hidden http image index input
    insert invalid item key list load local login main manager message model name new nil none null
    object optional options page params pass password path placeholder private prompt public query
    read redacted replace request required response result sample secret self server service session
    set settings static store str string system test text the this time todo token true type
    undefined update user util value view word write xxx your
""".split()
CODE_WORD_PATTERN = re.compile(
    "|".join(sorted(CODE_WORDS, key=len, reverse=True)), re.IGNORECASE
)

# Words that are common in sentences about passwords, but rare in passphrases.
SENTENCE_WORDS = """
    a again and are at be been cannot changed characters contain do does expired for forgot has in
    incorrect is least long match must not of or please reset see should stored the to too used was
    will with wrong you your
""".split()

# The same kind of words in French, German and Spanish.
NON_ENGLISH_SENTENCE_WORDS = """
    au caractères contenir de doit expiré invalide le moins obligatoire oublié requis trop votre
    abgelaufen erforderlich falsch ihr ist mindestens muss nicht ungültig vergessen zeichen zu
    al caducada caracteres debe demasiado incorrecta la menos obligatoria olvidada su tener
""".split()
ALL_SENTENCE_WORDS = {*SENTENCE_WORDS, *NON_ENGLISH_SENTENCE_WORDS}

# API key prefixes of well-known services.
KEY_PREFIXES = tuple(
    "AIza AKIA ASIA ghp_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split()
)

# Keyword groups for the features derived from a candidate's context and file path.
PASSWORD_WORDS = set("pass passcode passphrase passwd password pwd".split())
SECRET_WORDS = PASSWORD_WORDS | set(
    "auth basic bearer credential key secret token".split()
)
LOOKUP_WORDS = set(
    "cache foreign lookup next page partition primary public row sort".split()
)
PUBLIC_WORDS = set(
    "checksum commit digest etag hash id integrity md public sha uuid".split()
)
EXAMPLE_WORDS = set(
    "demo docs dummy example examples fake mock readme sample test tests".split()
)
SETTINGS_WORDS = set(
    "conf config credentials deploy env ini properties settings yaml yml".split()
)
CONTEXT_CHARS = 60
# A command may start before the context window used for neighbouring words.
COMMAND_CONTEXT_CHARS = 400

CHARACTER_CLASSES = {"Nd": "digit", "Lu": "upper", "Ll": "lower"}
HEX_DIGITS = "0123456789abcdef"
REDACTION = "<secret>"

# Context templates for synthetic findings, covering both secrets and similar false positives.
SECRET_TEMPLATES = [
    'token = "{}"',
    "API_KEY={}",
    '"client_secret": "{}",',
    "password: {}",
    "authToken = '{}'",
    "Authorization: Bearer {}",
    "export SECRET_KEY={}",
    "db://admin:{}@host",
    "my key is {}",
    "run --api-key {}",
    "<token>{}</token>",
    "/v1/items?access_token={}&page=2",
]
PASSWORD_TEMPLATES = [
    'password = "{}"',
    "DB_PASSWORD={}",
    '"password": "{}",',
    "passphrase: '{}'",
    "password: {}",
    "passwd={}",
    "Uid=app;Pwd={};",
    "login --password {}",
    "<password>{}</password>",
    '<property name="password" value="{}"/>',
    "db://admin:{}@host",
    'secret = "{}"',
]
LOOKUP_TEMPLATES = [
    "primary key: {}",
    'sort_key = "{}"',
    "key={}",
    '"key": "{}",',
    "<key>{}</key>",
    "cacheKey: '{}'",
    "the token: {}",
    "the secret: {}",
    "auth: {}",
    "sort --key {}",
    "Bearer {}",
    "the password is {}",
]
PUBLIC_TEMPLATES = [
    "commit {}",
    'sha256 = "{}"',
    '"id": "{}",',
    "checksum: {}",
    "ETag: {}",
    "request_id={}",
    'example_token = "{}"',
    "public_key: {}",
]


@dataclass
class Forest:
    """A random forest stored as parallel node arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray
    # Vocabulary for the dictionary coverage feature.
    dictionary: frozenset[str]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of being a secret, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.secret_share[nodes].mean(axis=1)


def extract_words(text: str) -> list[str]:
    """Split prose, paths, snake_case and camelCase into lowercase words."""
    return [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def read_dictionary(tokenizer_path: str | None = None) -> list[str]:
    """Read the words of four or more letters from a byte-level tokenizer, most frequent first.

    Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``, which yields about 18,000 words.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    vocab = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    # Byte-level tokenizers encode a word's leading space as U+0120.
    return [
        token[1:]
        for token in sorted(vocab, key=vocab.get)
        if re.fullmatch("Ġ[a-z]{4,}", token)
    ]


def count_dictionary_letters(value: str, dictionary: frozenset[str]) -> int:
    """Count the letters covered by dictionary words, using greedy longest matching."""
    n_covered = 0
    for word in extract_words(value):
        start = 0
        while start < len(word) - 3:
            ends = range(min(len(word), start + 20), start + 3, -1)
            end = next((end for end in ends if word[start:end] in dictionary), start)
            n_covered, start = n_covered + end - start, max(end, start + 1)
    return n_covered


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted, non-overlapping (start, end) spans of all candidates.

    The more specific patterns run first, and each later one searches only between the candidates
    found so far. Otherwise a long variable name would match the generic pattern and hide its value.
    """
    spans = []
    for pattern in CANDIDATE_PATTERNS:
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        for start, end in batched(bounds, 2):
            spans += [
                match.span(match.lastindex)
                for match in pattern.finditer(text, start, end)
            ]
        spans.sort()
    # A private key is matched by its body, so drop a BEGIN header captured as an assigned value.
    return [
        (start, end) for start, end in spans if not text.startswith("-----BEGIN", start)
    ]


def normalise_password_prefix(prefix: str) -> str:
    """Normalise a command or non-English phrase before a password to its English equivalent.

    This lets the model generalise from values after ``password=`` to all of these prefixes.
    """
    prefix = re.sub(
        NON_ENGLISH_PASSWORD_PATTERN,
        "password",
        COMMAND_PREFIX_PATTERN.sub(" password=", prefix),
    )
    return re.sub(rf"password (?:{NON_ENGLISH_IS_PATTERN})\b", "password is", prefix)


def extract_candidate_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Build a feature vector from a candidate, its context on the line, and its document's path."""
    before = normalise_password_prefix(before[-COMMAND_CONTEXT_CHARS:])
    before = before[-CONTEXT_CHARS:].rstrip("\r\n").rpartition("\n")[2]
    after = after[:CONTEXT_CHARS].partition("\n")[0]
    char_classes = [
        CHARACTER_CLASSES.get(unicodedata.category(char), "other") for char in value
    ]
    transitions = Counter(pairwise(char_classes))
    length = max(len(value), 1)
    words_before = extract_words(before)
    words_after = extract_words(after)
    context_windows = [words_before[-1:], words_before[-3:], words_after[:3]]
    words = value.lower().split() or [""]
    return [
        len(value),
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *[char_classes.count(name) / length for name in ("digit", "upper", "other")],
        sum(n for (a, b), n in transitions.items() if a != b) / length,
        sum(n for (a, b), n in transitions.items() if a != b and "digit" in (a, b))
        / length,
        transitions["lower", "upper"] / length,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
        len(re.findall("[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])", value.lower()))
        / length,
        value.startswith(KEY_PREFIXES),
        count_dictionary_letters(value, dictionary) / length,
        sum(map(len, CODE_WORD_PATTERN.findall(value))) / length,
        len(words),
        sum(word in ALL_SENTENCE_WORDS for word in words) / len(words),
        len(set(value)) / length,
        bool(re.fullmatch(r"[$%#]?[{<(\[].*[}>)\]]s?|\$[A-Za-z_]+|%\w*%?s?", value)),
        bool(
            re.match(
                r"[A-Za-z_]{2,}(?:\.[A-Za-z_]{2,})*(?:\.[A-Za-z_]{2,}$|[(\[])", value
            )
        ),
        *[
            len(keywords.intersection(extract_words(path)))
            for keywords in (EXAMPLE_WORDS, SETTINGS_WORDS)
        ],
        *[
            len(keywords.intersection(window))
            for window in context_windows
            for keywords in (
                PASSWORD_WORDS,
                SECRET_WORDS,
                LOOKUP_WORDS,
                PUBLIC_WORDS,
                EXAMPLE_WORDS,
            )
        ],
        before.endswith(('"', "'")),
        before.endswith(" is "),
        before.rstrip("\"' ").endswith(("=", ":", "=>")),
        after.startswith("@"),
    ]


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 8000
) -> DataFrame:
    """Generate synthetic labelled findings to train on until a team has triaged its own."""
    rng = random.Random(0)
    dictionary = read_dictionary()
    base32 = string.ascii_uppercase + "234567"
    base62 = string.ascii_letters + string.digits

    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_text() -> str:
        return " ".join(rng.sample(dictionary[:3000], rng.randrange(6)))

    findings = []
    for _ in range(n_findings):
        code_words = rng.sample(CODE_WORDS, rng.randrange(2, 6))
        digest = rng.choice(
            [
                random_string(HEX_DIGITS, 16, 20, 32, 40, 64),
                str(uuid.UUID(int=rng.getrandbits(128))),
            ]
        )
        key = rng.choice(
            [
                random_string(base62, 24, 32, 48),
                random_string(base62 + "+/", 40, 43, 86),
                random_string(base32, 20, 32),
                f"{random_string(string.ascii_lowercase, 2, 3, 4)}_{random_string(base62, 24, 36)}",
            ]
        )
        prefix = rng.choice(KEY_PREFIXES)
        service_key = prefix + (
            random_string(base32, 16)
            if prefix.isupper()
            else random_string(base62, 24, 36)
        )
        placeholders = [
            rng.choice("-_.").join(code_words),
            "_".join(code_words).upper(),
            "".join(map(str.title, code_words)),
            "${" + "_".join(code_words).upper() + "}",
            f"<{'-'.join(code_words[1:])}>",
            rng.choice("x0*") * rng.randrange(8, 41),
            base62[: rng.randrange(8, 41)],
            prefix
            + rng.choice(
                ["X" * 16, "x" * 36, "_".join(code_words), "".join(code_words).upper()]
            ),
        ]
        benign_tokens = [
            random_string(string.ascii_lowercase, 20, 24, 30).title(),
            random_string(
                rng.choice([string.ascii_lowercase, string.ascii_uppercase]), 20, 24, 30
            ),
            random_string(string.digits, 20, 24, 32),
            f"{rng.choice('/-').join(code_words)}/{rng.randrange(3000)}",
        ]
        vocab_words = rng.sample(dictionary, rng.randrange(3, 6))
        number, symbol = random_string(string.digits, 1, 2, 3, 4), rng.choice(
            "!#$*.?@_"
        )
        strong_passwords = [
            random_string(base62 + "!#%&*,;$@^+", 4, 5, 6, 8, 10, 12, 16, 24),
            random_string(base62, 6, 8, 10, 12),
            rng.choice([vocab_words[0], vocab_words[0].title()])
            + rng.choice([number, number + symbol]),
            vocab_words[0].title().translate(str.maketrans("aeios", "@3105")) + number,
        ]
        weak_passwords = [
            vocab_words[0],
            random_string(string.digits, 4, 6, 8),
            rng.choice(["", "-"]).join(vocab_words),
            " ".join(vocab_words),
            f"{' '.join([vocab_words[0], rng.choice(SENTENCE_WORDS), *vocab_words[1:]])} {number}{symbol}",
        ]
        code_snippets = [
            code_words[0],
            code_words[0].title(),
            f"{code_words[0]}.{code_words[1]}",
            f"{code_words[0]}_{rng.choice([code_words[1], vocab_words[0]])}",
            f"{code_words[0]}{vocab_words[0].title()}({rng.choice(['', code_words[1]])})",
            f'{code_words[0]}.{vocab_words[0]}["{code_words[1].upper()}"]',
            rng.choice(["${}", "%{}%", "{{{{ {} }}}}", "[{}]", "<{}>"]).format(
                vocab_words[0].upper()
            ),
            rng.choice("x*.?-") * rng.randrange(1, 9),
            " ".join(
                [*rng.sample(SENTENCE_WORDS, rng.randrange(1, 6)), code_words[0]]
            ).capitalize(),
        ]
        identifiers = [
            vocab_words[0],
            vocab_words[0] + vocab_words[1].title(),
            "_".join(vocab_words[:2]),
            number[:2],
            code_words[0],
        ]
        is_secret, templates, value = rng.choice(
            [
                (True, SECRET_TEMPLATES, digest),
                (True, [*SECRET_TEMPLATES, "{}", "{}", "{}"], key),
                (True, SECRET_TEMPLATES, service_key),
                *[(True, ["{}"], service_key)] * 2,
                (
                    True,
                    SECRET_TEMPLATES,
                    random_string(base62 + "!#%&*", 8, 10, 12, 16),
                ),
                (
                    True,
                    ["-----BEGIN PRIVATE KEY-----\n{}"],
                    random_string(base62 + "+/", 64, 200, 1600),
                ),
                (False, [*PUBLIC_TEMPLATES, "{}"], digest),
                (False, PUBLIC_TEMPLATES, key),
                (False, SECRET_TEMPLATES + PUBLIC_TEMPLATES, rng.choice(placeholders)),
                (False, SECRET_TEMPLATES, rng.choice(placeholders)),
                (False, ["{}"], rng.choice(benign_tokens)),
                (
                    False,
                    ["the key: {}", "the secret: {}"],
                    random_string(string.ascii_lowercase, 6, 8, 11),
                ),
                (
                    True,
                    [*PASSWORD_TEMPLATES, "the password is {}"],
                    rng.choice(strong_passwords),
                ),
                (True, PASSWORD_TEMPLATES, rng.choice(strong_passwords)),
                *[
                    (True, PASSWORD_TEMPLATES, value)
                    for value in rng.sample(weak_passwords, 2)
                ],
                (False, PASSWORD_TEMPLATES, rng.choice(placeholders)),
                *[
                    (False, PASSWORD_TEMPLATES + SECRET_TEMPLATES, value)
                    for value in rng.sample(code_snippets, 3)
                ],
                *[
                    (False, LOOKUP_TEMPLATES, value)
                    for value in rng.sample(identifiers, 2)
                ],
            ]
        )
        before, after = rng.choice(templates).split("{}")
        likely_paths = (
            ["config/prod.yml", ".env"]
            if is_secret
            else ["docs/setup.md", "tests/data.py"]
        )
        path = rng.choice(
            [*likely_paths, "", "web", "src/main.py", "deploy.ini", "README.md"]
        )
        findings.append(
            (
                value,
                f"{random_text()} {before}",
                f"{after} {random_text()}",
                path,
                is_secret,
            )
        )
    columns = ["value", "before", "after", "path", "is_secret"]
    return spark.createDataFrame(pa.table(list(zip(*findings)), names=columns))


def train_forest(
    findings: DataFrame,
    n_trees: int = 40,
    max_depth: int = 12,
    tokenizer_path: str | None = None,
) -> Forest:
    """Train the random forest on all labelled findings.

    A finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and ``is_secret``.
    Unlabelled rows are dropped, and other nulls become empty strings. With no labelled findings
    there are no known false positives, so every candidate is classified as a secret. The dictionary
    is read from ``tokenizer_path``; see ``read_dictionary``.
    """
    dictionary = frozenset(read_dictionary(tokenizer_path))
    text_columns = ["value", "before", "after", "path"]
    training_df = (
        findings.select(*text_columns, F.col("is_secret").cast("double"))
        .fillna("")
        .dropna()
    )
    if training_df.isEmpty():
        return Forest(*np.zeros((5, 1), int), np.ones(1), dictionary)

    @F.pandas_udf("array<double>")
    def extract_features(rows: pd.DataFrame) -> pd.Series:
        feature_rows = (
            extract_candidate_features(*row, dictionary) for row in rows.to_numpy()
        )
        return pd.Series([np.array(features, float) for features in feature_rows])

    features = array_to_vector(extract_features(F.struct(*text_columns))).alias(
        "features"
    )
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    work_dir = new_work_dir(findings.sparkSession, "secret-forest")
    classifier.fit(training_df.select("is_secret", features).checkpoint()).save(
        work_dir
    )

    # A saved model stores its nodes as a table, numbered from 0 within each tree.
    nodes = (
        findings.sparkSession.read.parquet(f"{work_dir}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.get("impurityStats", 0).alias("harmless"),
            F.coalesce(F.get("impurityStats", 1), F.lit(0.0)).alias("secret"),
        )
        .toPandas()
        .sort_values(["treeID", "id"], ignore_index=True)
    )
    root = nodes.index - nodes["id"]
    children = [
        root + np.maximum(nodes[side], nodes["id"])
        for side in ("leftChild", "rightChild")
    ]
    secret_probability = nodes["secret"] / (nodes["secret"] + nodes["harmless"])
    columns = [
        root.unique(),
        nodes["feature"],
        nodes["threshold"],
        *children,
        secret_probability,
    ]
    return Forest(*map(np.asarray, columns), dictionary)


def build_secret_scanner(
    forest: Forest, min_probability: float = 0.5
) -> Callable[..., Column]:
    """Build a pandas UDF that takes text and path columns, and detects and redacts secrets.

    The UDF returns a struct of ``n_candidates``, the ``secrets`` (start, end, probability) with
    end-exclusive code point offsets, and the ``redacted`` text. ``min_probability`` is inclusive.
    A null text has no secrets and stays null, and a null path is treated as empty. Long texts are
    not truncated; time and memory grow linearly with their length.
    """

    def scan_text(text: str, path: str) -> tuple[int, list[dict], str]:
        spans = find_candidate_spans(text)
        secrets = []
        for span_batch in batched(spans, 1000):
            features = [
                extract_candidate_features(
                    text[start:end],
                    text[max(start - COMMAND_CONTEXT_CHARS, 0) : start],
                    text[end : end + CONTEXT_CHARS],
                    path,
                    forest.dictionary,
                )
                for start, end in span_batch
            ]
            for (start, end), probability in zip(
                span_batch, forest.probabilities(np.array(features))
            ):
                if probability >= min_probability:
                    secrets.append(
                        {"start": start, "end": end, "probability": probability}
                    )

        bounds = [
            0,
            *(secret[field] for secret in secrets for field in ("start", "end")),
            len(text),
        ]
        clean_segments = [
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        return len(spans), secrets, REDACTION.join(clean_segments)

    secrets_type = "array<struct<start: long, end: long, probability: double>>"

    @F.pandas_udf(f"n_candidates long, secrets {secrets_type}, redacted string")
    def scan(texts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        # Prefilter with Arrow's much faster regex engine, since many texts have no candidates.
        prefilter_mask = pc.match_substring_regex(
            pa.array(texts, pa.string()), PREFILTER_PATTERN
        )
        rows = [
            scan_text(text, path or "") if needs_scan else (0, [], text)
            for text, path, needs_scan in zip(texts, paths, prefilter_mask.to_pylist())
        ]
        return pd.DataFrame(rows, columns=["n_candidates", "secrets", "redacted"])

    return scan


def find_secrets(
    docs: DataFrame, forest: Forest, path_column: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id`` and the scan result fields; see ``build_secret_scanner``.

    Null ids and duplicate rows pass through, other columns are ignored, and empty input returns
    no rows. If ``path_column`` is missing, all paths are treated as empty.
    """
    path = F.col(path_column) if path_column in docs.columns else F.lit("")
    scan_result = build_secret_scanner(forest)("text", path)
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


def redact_secrets(
    docs: DataFrame, forest: Forest, path_column: str = "source"
) -> DataFrame:
    """Return ``docs`` with secrets redacted from ``text``, updating ``n_chars`` if present.

    Rows without secrets, including those with null or empty text, are returned unchanged.
    Duplicate rows are redacted identically, and empty input returns no rows. If ``path_column`` is
    missing, all paths are treated as empty.
    """
    path = F.col(path_column) if path_column in docs.columns else F.lit("")
    scan_result = build_secret_scanner(forest)("text", path)
    redacted_row = F.col("row").withField("text", F.col("scan.redacted"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("scan.secrets") > 0, F.length("scan.redacted"))
        redacted_row = redacted_row.withField(
            "n_chars", F.coalesce(n_chars, "row.n_chars")
        )
    return (
        docs.select(F.struct("*").alias("row"), scan_result.alias("scan"))
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate count, secret count and secret spans for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scan_results = find_secrets(docs, train_forest(generate_synthetic_findings(spark)))
    return scan_results.select(
        "doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets"
    )
