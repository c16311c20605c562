"""Character-level Markov chains that distinguish random strings from ordinary identifiers, in pure Spark SQL."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regexp_extract_all, xxhash64

from landbase.functions.columns import named, quoted
from landbase.llm.frames import let

ALPHABET = "+-/_" + string.digits + string.ascii_letters
CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"

_BIGRAM_PATTERN = f"(?=({CHARACTER_PATTERN}{{2}}))"

# Words that commonly appear in identifiers, paths and config keys.
_PROGRAMMING_WORDS = """
    abstract access account action adapter address analysis application archive array async attribute
    backup binary block buffer build button cache callback change channel check child class click client
    column command common compare complex component config connection content context control count create
    current customer data debug default delete device display document download dynamic element empty
    enable engine equal error event example exception execute export factory field file filter first
    format function gateway get global graph group handler header height helper history image index input
    instance interface item java job join json key label language layout length library limit link list
    load local lookup manager mapping maximum message method minimum model module name network next node
    number object offset option order output package page parser password path payment policy private
    process product profile project property provider proxy public query queue read record remove report
    request resource response result return review schema screen search security server service session
    settings shadow size source stream string style subject support switch system table target template
    test text thread timeout token type update user utility valid value version view width window with
    worker wrapper write zone
""".split()

_FIRST_CODE = ord(min(ALPHABET))
_N_CODES = ord(max(ALPHABET)) - ord(min(ALPHABET)) + 1

# Clip log ratios so that no single bigram, such as one unseen in training, can decide the classification.
_MAX_LOG_RATIO = 3.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character transition: log P(transition | random) - log P(transition | ordinary)."""

    log_ratios: dict[str, float]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
        """Train both chains on all rows of a DataFrame with ``sample`` and ``is_random`` columns.

        Only the 66 x 66 transition counts are collected to the driver. Rows with a null and transitions
        outside ``ALPHABET`` are ignored. With no samples, every string scores 0.
        """
        bigrams = explode(regexp_extract_all("sample", lit(_BIGRAM_PATTERN), 1))
        labelled_bigrams = samples.where("is_random IS NOT NULL").select(
            "is_random", bigrams.alias("step")
        )
        counts = Counter()
        for is_random, bigram, count in (
            labelled_bigrams.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random, bigram] += count
            counts[is_random, bigram[0]] += count

        def transition_prob(is_random: bool, bigram: str) -> float:
            return (counts[is_random, bigram] + smoothing) / (
                counts[is_random, bigram[0]] + smoothing * len(ALPHABET)
            )

        ratios = {
            a
            + b: math.log(transition_prob(True, a + b) / transition_prob(False, a + b))
            for a in ALPHABET
            for b in ALPHABET
        }
        return cls(
            {
                bigram: round(max(-_MAX_LOG_RATIO, min(ratio, _MAX_LOG_RATIO)), 2)
                for bigram, ratio in ratios.items()
            }
        )

    def log_ratio(self, value: str) -> str:
        """Return Spark SQL for the log-likelihood ratio of an ASCII string. Above 0, it is more likely random."""
        chars = [chr(_FIRST_CODE + offset) for offset in range(_N_CODES)]
        scaled_ratios = ",".join(
            str(round(100 * self.log_ratios.get(a + b, 0)))
            for a in chars
            for b in chars
        )
        lookup_table = f"cast(split('{scaled_ratios}', ',') AS array<int>)"
        index = f"(ascii(step) - {_FIRST_CODE}) * {_N_CODES} + ascii(right(step, 1)) - {_FIRST_CODE}"
        bigrams = f"regexp_extract_all({value}, {quoted(_BIGRAM_PATTERN)}, 1)"
        return let(
            "ratios",
            lookup_table,
            f"aggregate({bigrams}, 0L, (total, step) -> total + ratios[{index}]) / 100",
        )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 2_000, n_samples: int = 20_000
) -> DataFrame:
    """Generate synthetic labelled training data for an unlabelled corpus.

    The random class has ``n_samples`` hash digests in encodings typical of secret keys. The ordinary class has
    ``n_samples`` identifiers built from programming words, plus up to ``n_samples`` built from phrases in the
    ``max_documents`` documents with the lowest id hash, so that long words in the corpus's languages score as ordinary.
    """
    ids = docs.sparkSession.range(n_samples)
    digest = "sha2(string(id), 512)"
    base64 = f"base64(unhex({digest}))"
    base62 = f"regexp_replace({base64}, '[^A-Za-z0-9]', '')"
    encodings = (digest, f"upper({digest})", base64, f"translate({base64}, '+/', '-_')")
    encodings += (base62, f"upper({base62})", f"lower({base62})")
    random_samples = ids.select(
        *named(sample=f"left({_pick_choice(encodings, 'id')}, 40)", is_random="true")
    )

    vocabulary = f"split({quoted(' '.join(_PROGRAMMING_WORDS))}, ' ')"
    words = [
        f"{vocabulary}[pmod(xxhash64(id, {position}), {len(_PROGRAMMING_WORDS)})]"
        for position in range(3)
    ]
    synthetic_phrases = ids.select(*named(phrase=f"concat_ws(' ', {', '.join(words)})"))
    phrases = synthetic_phrases.union(
        _sample_corpus_phrases(docs, max_documents, n_samples)
    )
    number = "pmod(xxhash64(phrase, 'number'), 1000000000000)"
    suffixes = ("''",) * 8 + (
        f"' ' || {number} % 100",
        f"' ' || (1990 + {number} % 50)",
        f"' ' || {number}",
    )
    suffixed_phrases = phrases.select(
        *named(phrase=f"phrase || {_pick_choice(suffixes, 'xxhash64(phrase, 1)')}")
    )
    naming_styles = tuple(
        f"replace(phrase, ' ', '{separator}')" for separator in ("", "_", "-", "/")
    )
    naming_styles += ("replace(initcap(phrase), ' ', '')",) * 2 + (
        "upper(replace(phrase, ' ', '_'))",
    )
    return random_samples.union(
        suffixed_phrases.select(
            *named(
                sample=_pick_choice(naming_styles, "xxhash64(phrase, 2)"),
                is_random="false",
            )
        )
    )


def _sample_corpus_phrases(
    docs: DataFrame, max_documents: int, n_phrases: int
) -> DataFrame:
    hashed_docs = docs.select("text", *named(draw="xxhash64(doc_id)"))
    hash_cutoff = (
        hashed_docs.select("draw")
        .orderBy("draw")
        .limit(max_documents)
        .agg(F.max("draw"))
        .first()[0]
    )
    phrase_expr = "explode(regexp_extract_all(lower(text), '[a-z]{2,30}+ [a-z]{2,30}+ [a-z]{2,30}+', 0))"
    phrases = (
        hashed_docs.where(col("draw") <= lit(hash_cutoff))
        .select(*named(phrase=phrase_expr))
        .distinct()
    )
    return phrases.orderBy(xxhash64("phrase"), "phrase").limit(n_phrases)


def _pick_choice(choices: tuple[str, ...], selector: str) -> str:
    return f"elt(int(pmod({selector}, {len(choices)})) + 1, {', '.join(choices)})"
