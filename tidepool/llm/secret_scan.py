"""Secret scanning with a random forest that removes false positives.

A pattern finds long runs of key-like characters.  A forest, trained on
labelled findings, judges each by its length, the changes between kinds of
characters, how much of it is made of dictionary words, the path of the text
and the words beside it.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import table

# A whole web token of three or five parts, or a run of key characters with its padding.  The slashes of "://" start no run.
CANDIDATE = re.compile(
    r"(?:(?<=://)|(?<![\w+/-])(?!(?<=:)//))"
    r"(?:eyJ[\w-]+\.[\w-]*\.[\w-]+(?:\.[\w-]+\.[\w-]+)?|[\w+/-]{16,}(?:={1,2}(?![\w+/=-]))?)",
    re.ASCII,
)
FINDING = "array<struct<start:int,length:int,score:double>>"
CREDENTIAL_WORDS = re.compile(r"(?i)token|secret|passw|pwd|credential|api.?key|access.?key|private.?key|auth|bearer")
HARMLESS_WORDS = re.compile(r"(?i)commit|sha|md5|digest|checksum|hash|uuid|guid|card|phone|order|invoice|isbn|version|build|image|file|id\b")
SAMPLE_PATH = re.compile(r"(?i)test|spec|example|sample|fixture|mock|docs?/")
ASSIGNED = re.compile(r"""[=:]\s*["']?$""")
KEY_SHAPE = re.compile(r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|AIza|eyJ[\w-]+\.eyJ)[\w.-]{16,}|A[KS]IA[A-Z2-7]{16}$", re.ASCII)
URL_USER = re.compile(r"://[^\s/:@]*:?$")
EARLIER_PARTS = re.compile(r"(?:[A-Za-z0-9_-]+\.)+$")
# Common parts of names in code and prose, for telling identifiers from random text.
DICTIONARY = (
    "access account action address agent alpha application article backup batch beta binary block browser buffer build button cache "
    "channel charge check class client cluster code column command commit common config connection content context control counter "
    "current customer data database default delete demo deploy detail device digest direct display document domain download driver "
    "element email engine entity error event example export factory failure feature field file filter final folder format function "
    "gateway general global group handler header history image import index info input insert install instance integration internal "
    "invoice item journal kernel label layout level library limit list local logger login machine manager mapping master member memory "
    "message method model module monitor name network node number object offset option order output package page panel parameter parent "
    "partition password path pattern payment picture platform plugin policy position prefix primary private process product profile "
    "project property provider public query queue random range record reference region release remote report request resource response "
    "result return root route sample schedule schema scope screen script search section secret security select sequence server service "
    "session setting shared simple single snapshot source stage standard start state static status storage store stream string style "
    "system table target task template test text thread time title token topic total track transaction transfer type update upload user "
    "utility value variable version video view window worker"
).split()
PARTS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
KINDS = np.zeros(128, np.int8)
KINDS[48:58], KINDS[65:91], KINDS[97:123] = 1, 2, 3
# How usual a letter is after another one in words; random letters are full of unusual pairs.
PAIRS = np.ones((128, 128))
for word in DICTIONARY:
    np.add.at(PAIRS, (list(word[:-1].encode()), list(word[1:].encode())), 1)
PAIRS = np.log2(PAIRS)


def features(value: str, before: str, after: str, path: str | None) -> list[float]:
    """Numbers that describe a candidate and its surroundings."""
    kinds = KINDS[np.frombuffer(value.encode("ascii"), np.uint8)]
    small = np.frombuffer(value.lower().encode("ascii"), np.uint8)
    size = len(value)
    counts = np.unique(np.frombuffer(value.encode("ascii"), np.uint8), return_counts=True)[1] / size
    before = EARLIER_PARTS.sub("", before)
    in_url = after[:1] == "@" and bool(URL_USER.search(before))
    return [
        float(size),
        float(np.count_nonzero(np.diff(kinds))) / size,
        float((kinds == 1).mean()),
        float((kinds == 2).mean()),
        float((kinds == 0).mean()),
        -float((counts * np.log2(counts)).sum()),
        sum(map(len, PARTS.findall(value.lower()))) / size,
        float(PAIRS[small[:-1], small[1:]].mean()),
        float(bool(KEY_SHAPE.match(value))),
        float(in_url or bool(CREDENTIAL_WORDS.search(before))),
        float(bool(HARMLESS_WORDS.search(before))),
        float(in_url or bool(ASSIGNED.search(before))),
        float(after[:1] in ('"', "'")),
        float(after[:1] == "=" or after[:1] == "@" and not in_url),
        float(bool(SAMPLE_PATH.search(path or ""))),
    ]


@dataclass
class Forest:
    """Trees as arrays: the feature and limit of each node, its two branches and its share of true findings."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of true findings over the trees, for each row."""
        total = np.zeros(len(rows))
        for feature, limit, branch, share in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := branch[at] > 0).any():
                right = rows[np.arange(len(rows)), feature[at]] > limit[at]
                at = np.where(inner, branch[at] + right, at)
            total += share[at]
        return total / len(self.trees)


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 25, depth: int = 8, seed: int = 7) -> Forest:
    """A random forest: each tree sees a bootstrap sample, each split some of the features."""
    rng = np.random.default_rng(seed)
    tried = max(1, round(rows.shape[1] ** 0.5) + 1)

    def split(at: np.ndarray) -> tuple[float, int, float] | None:
        best = None
        for f in rng.choice(rows.shape[1], tried, replace=False):
            order = at[np.argsort(rows[at, f], kind="stable")]
            x, y = rows[order, f], labels[order].cumsum()
            cut = np.flatnonzero(x[1:] > x[:-1])
            if not len(cut):
                continue
            left, true = cut + 1.0, y[cut]
            right, others = len(at) - left, y[-1] - true
            impurity = true * (1 - true / left) + others * (1 - others / right)
            k = int(impurity.argmin())
            if best is None or impurity[k] < best[0]:
                best = (float(impurity[k]), int(f), float(x[cut[k]] + x[cut[k] + 1]) / 2)
        return best

    grown = []
    for _ in range(trees):
        nodes = [[0, 0.0, 0, 0.0]]
        waiting = [(0, rng.integers(0, len(rows), len(rows)), 0)]
        while waiting:
            node, at, level = waiting.pop()
            nodes[node][3] = float(labels[at].mean())
            if level == depth or nodes[node][3] in (0.0, 1.0) or not (best := split(at)):
                continue
            nodes[node][:3] = [best[1], best[2], len(nodes)]
            right = rows[at, best[1]] > best[2]
            waiting += [(len(nodes), at[~right], level + 1), (len(nodes) + 1, at[right], level + 1)]
            nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
        grown.append(tuple(np.array(column) for column in zip(*nodes)))
    return Forest(grown)


def sample_findings(surroundings: list[str], count: int = 4000, seed: int = 7) -> list[tuple[str, str, str, str, int]]:
    """Made-up labelled findings ``(value, before, after, path, label)`` amid words of real texts.

    True ones are random keys of usual shapes, assigned to a credential's name
    or used as a URL's password.  False ones are digests, ids, numbers, paths,
    mail addresses, names of settings and long words in other places, or words
    where a key would stand.
    """
    rng = random.Random(seed)
    words = [word for text in surroundings for word in text.split()[:200]] or ["text"]
    name = ["token", "secret", "password", "api_key", "API_KEY", "auth_token", "access_key", "client_secret", "SECRET_KEY"]
    harmless = ["commit", "sha256", "md5", "checksum", "uuid", "order", "card", "invoice", "build", "file", "digest"]
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]
    plain = [word for word in words if re.fullmatch("[A-Za-z]+", word)] or ["text"]

    def key() -> str:
        letters = rng.choice(alphabets)
        if rng.random() < 0.1:
            return ".".join(["eyJ" + "".join(rng.choices(alphabets[3], k=33)), "eyJ" + "".join(rng.choices(alphabets[3], k=rng.randint(20, 200))), "".join(rng.choices(alphabets[3], k=43))])
        return rng.choice(["", "", "", "sk_live_", "ghp_"]) + "".join(rng.choices(letters, k=rng.choice([16, 20, 24, 32, 40, 40, 64])))

    def around() -> str:
        return " ".join(rng.choices(words, k=4))

    found = []
    for n in range(count):
        path = rng.choice(["", "src", "web/page", "config/app", "notes"])
        sign, quote = rng.choice([" = ", "=", ": ", ":"]), rng.choice(['"', '"', "'", ""])
        if n % 16 == 1:
            scheme, user = rng.choice(["postgres", "mysql", "redis", "https", "amqp"]), rng.choice(["app:", "admin:", "root:", ":", ""])
            found.append((key(), f"{around()} {scheme}://{user}", f"@{rng.choice(words)} {around()}", path, 1))
            continue
        if n % 16 == 3:
            # Keys that their issuer marks are secrets under any name.
            marked = rng.choice(["ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "hf_", "AIza"]) + "".join(rng.choices(alphabets[3], k=rng.choice([24, 36])))
            marked = rng.choice([marked, marked, "AKIA" + "".join(rng.choices(alphabets[2], k=16))])
            found.append((marked, f"{around()} {rng.choice(['', 'X=', 'export KEY=', 'id: ', 'file = '])}{quote}", f"{quote} {around()}", path, 1))
            continue
        if n % 2:
            quote, sign = (quote, sign) if rng.random() < 0.7 else ("", "=")
            found.append((key(), f"{around()} {rng.choice(name)}{sign}{quote}", f"{quote} {around()}", path, 1))
            continue
        kind = rng.randrange(9)
        value = [
            lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64]))),
            lambda: "-".join("".join(rng.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12)),
            lambda: "".join(rng.choices("0123456789", k=rng.choice([16, 16, 18, 20]))),
            lambda: rng.choice(["_", "-", "/"]).join(rng.choices(DICTIONARY, k=4)),
            lambda: ("".join(re.findall("[a-zA-Z]+", " ".join(rng.choices(words, k=12)))) + "abcdefghijklmnop")[: rng.randint(16, 40)],
            lambda: "/".join(["com", *rng.choices(["2015", "07", "12", "p", "news", "wiki", *DICTIONARY], k=3), "-".join(rng.choices(plain, k=rng.randint(2, 7)))]).ljust(16, "e"),
            lambda: rng.choice(["-", "_", "-", "/"]).join(rng.choices(plain, k=rng.randint(3, 7))).ljust(16, "s"),
            lambda: (rng.choice(plain) + rng.choice(["", "-", "_"]) + rng.choice(plain) + str(rng.randrange(10**4))).ljust(16, "0"),
            lambda: "_".join(rng.choices(DICTIONARY, k=4)).upper(),
        ][kind]()
        if kind > 6:
            # Mail addresses before their "@", and names of settings before their value.
            found.append((value, f"{around()} {rng.choice(['', 'export ', 'mail: '])}", ("@" if kind == 7 else "=") + around(), path, 0))
            continue
        # Names of settings and plain words also follow credential words; digests and ids only follow harmless ones.
        lead = rng.choice(name if kind > 2 and rng.random() < 0.5 else harmless) + sign + quote if rng.random() < 0.6 else ""
        found.append((value, f"{around()} {lead}", f"{quote if lead else ''} {around()}", rng.choice([path, "tests/fixtures", "docs/example"]), 0))
    return found


def secret_findings(text: str, path: str, forest: Forest, spark: SparkSession) -> Column:
    """An array column with the place (in characters) and score of each candidate in ``text``.

    Null and empty texts have none; a null path counts as empty.
    """
    shared = spark.sparkContext.broadcast(forest)

    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        places, rows, counts = [], [], []
        for text, path in zip(texts, paths):
            value, at = text.as_py() or "", path.as_py()
            found = list(CANDIDATE.finditer(value))
            counts.append(len(found))
            places += [(m.start(), len(m[0])) for m in found]
            rows += [features(m[0], value[max(0, m.start() - 60) : m.start()], value[m.end() : m.end() + 20], at) for m in found]
        scores = iter(shared.value.score(np.array(rows)) if rows else ())
        place = iter(places)
        out = [[{"start": start, "length": size, "score": float(next(scores))} for start, size in (next(place) for _ in range(n))] for n in counts]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])))

    return F.arrow_udf(scan, FINDING)(text, path)


def trained_forest(docs: DataFrame, text: str = "text", texts: int = 200) -> Forest:
    """A forest fitted on made-up findings amid the words of at most ``texts`` rows."""
    found = sample_findings([row[0] for row in docs.select(text).where(F.col(text).isNotNull()).take(texts)])
    return train(np.array([features(*row[:4]) for row in found]), np.array([row[4] for row in found], float))


def redact(text: str, findings: str, least: float = 0.5) -> Column:
    """``text`` with ``[SECRET]`` in place of each finding that scores ``least`` or more."""

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, found):
            value = text.as_py()
            for place in reversed(places.as_py() or []):
                if place["score"] >= least:
                    value = value[: place["start"]] + "[SECRET]" + value[place["start"] + place["length"] :]
            out.append(value)
        return pa.array(out, pa.string())

    return F.when(F.exists(findings, lambda place: place.score >= least), F.arrow_udf(cut, "string")(text, findings)).otherwise(F.col(text))


def document_secrets(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Every candidate in the documents: its place, length, score and whether it is taken for a secret."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", F.explode(secret_findings("text", "source", trained_forest(docs), spark)).alias("finding"))
    return found.select("doc_id", "finding.*").withColumn("is_secret", F.col("score") >= least)
