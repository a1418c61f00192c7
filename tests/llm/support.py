"""Helpers for building small test corpora from synthetic words."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe

SYLLABLES = {
    "aa": "ka lo mi ra su te no wa".split(),
    "bb": "sch ung ber keit ach lich tz en".split(),
    "cc": "eau ré que ment oi ç elle tion".split(),
    "dd": "да не ко ро вич ст ла ми".split(),
    "ee": "th ing er on wh ed ly ble".split(),
    "ff": "ción do ñ as ue ll ja bo".split(),
    "gg": "yy kk ää ss uu nen tta ii".split(),
}


def words(rng: Random, word_count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(rng: Random, word_count: int, language: str = "aa") -> str:
    return " ".join(words(rng, word_count, language))


def generate_random_strings(
    fragments: list[str], count: int, max_fragments: int, seed: int = 0
) -> list[str]:
    """Generate random concatenations of `fragments` to exercise unexpected combinations."""
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts using their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_dataframe(spark, "doc_id bigint, text string", rows)


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    table = df.select("doc_id", column).toArrow()
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )
