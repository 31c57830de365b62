"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rolewatch.llm.anchors import link_fingerprints
from rolewatch.llm.batches import Columns, map_texts
from rolewatch.llm.corpus import DOC_KEY, document_key, keeps_other_columns
from rolewatch.operators.bloom import split_by_keys
from rolewatch.operators.components import connected_components
from rolewatch.operators.keyed import join_skewed
from rolewatch.session import materialize, stored

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FINGERPRINTS_PER_TASK = 200_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text
    shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's canonical document key and row count."""

    def fingerprint_batch(texts: list[bytes]) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts]]

    hashed = stored(
        map_texts(
            docs.select(document_key(), "text"), fingerprint_batch, "fingerprint long"
        )
    )
    # Rows are small but fan out roughly a hundredfold. An explicit count stops Spark from coalescing the partitions.
    n_partitions = max(
        hashed.sparkSession.sparkContext.defaultParallelism,
        hashed.count() // FINGERPRINTS_PER_TASK,
    )
    distinct = materialize(
        hashed.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    roots = connected_components(link_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    labeled = join_skewed(hashed, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    nulls_last = F.struct(F.col(DOC_KEY).doc_id.isNull(), DOC_KEY)
    components = labeled.groupBy("root").agg(
        F.min(nulls_last)[DOC_KEY].alias("leader"), F.count("*").alias("n_rows")
    )
    return join_skewed(labeled, components, ["root"])


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. ``component_id``
    is the smallest ``doc_id`` in the connected component, and is null only if all its ids are null. Null and
    blank texts have fingerprint zero and are matched like any other. Fingerprints are deduplicated before the search.
    Texts are never truncated, and empty input gives an empty result.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        f"{DOC_KEY}.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        F.col("n_rows").alias("component_size"),
    )


@keeps_other_columns
def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row with the smallest ``doc_id`` from each component of :func:`simhash_components`."""
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("n_rows") > 1
    )
    flags = materialize(
        duplicates.select(DOC_KEY, (F.col(DOC_KEY) == F.col("leader")).alias("leads"))
    )
    candidates, singletons = split_by_keys(
        docs.drop(DOC_KEY).select("*", document_key()), flags, [DOC_KEY]
    )
    canonical = join_skewed(
        candidates, flags.filter(~F.col("leads")), [DOC_KEY], "left_anti"
    ).dropDuplicates([DOC_KEY])
    return singletons.unionByName(canonical).drop(DOC_KEY)
