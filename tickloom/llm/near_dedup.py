"""Near-duplicate detection using circulant MinHash, LSH banding and connected components.

1. In a single pass, compute each text's shingle set digest and one LSH key per band.
2. Link documents with identical sets directly, and pass only the lowest id to the next steps.
3. Select documents that share a band key as candidates, and fetch only their texts.
4. Verify each candidate against the most frequent leader of its buckets. This connects nearly
   every duplicate group, regardless of size, with one comparison per member.
5. For buckets that still span multiple components, verify all cross-component pairs.

Buckets are never capped or dropped, so a link is missed only if the pair shares no band.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    min_by,
    mode,
    nullif,
    struct,
    when,
)

from tickloom.llm import ragged, tiles
from tickloom.llm.batches import text_bytes, with_text_results
from tickloom.llm.groups import with_group_totals
from tickloom.llm.minhash import CirculantMinHash
from tickloom.llm.shingles import hash_shingles
from tickloom.operators.components import find_connected_components
from tickloom.operators.joins import join_lookup
from tickloom.storage.scratch import materialize

MAX_FALSE_NEGATIVE_RATE = 1e-4

# Buckets of at least this size mostly repeat across bands, so they are verified together.
_LARGE_BUCKET_THRESHOLD = 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: CirculantMinHash = CirculantMinHash(),
    block_bytes: int = tiles.BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``min_percent``
    percent. ``component_id`` is the lowest id in the connected component, and ``kept`` is true for
    the document with that id.

    Null texts and texts without words are never linked. Rows with a null id are also never linked,
    and are kept with a null component. Rows that share an id are treated as one document with the
    links of all their texts. ``block_bytes`` controls task size and does not affect the result.
    """
    if scheme.miss_chance(min_percent / 100) > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"{scheme} would miss pairs at {min_percent}%; use more or shorter bands"
        )
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_bytes("text").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, shingle_words, scheme))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    duplicates = materialize(_find_identical_sets(valid_sketches))
    buckets = materialize(
        _find_shared_buckets(
            join_lookup(valid_sketches, duplicates, ["id", "digest"], "anti")
        )
    )
    candidates = materialize(
        join_lookup(texts, _select_leaders(buckets), ["id"]).distinct()
    )

    verify_links = partial(
        tiles.confirmed_links,
        width=shingle_words,
        min_percent=min_percent,
        block_bytes=block_bytes,
    )
    leader_links = verify_links(_group_by_leader(candidates), among_outsiders=False)
    roots = find_connected_components(
        leader_links.union(duplicates.select("id", "original"))
    ).toDF("id", "root")
    remaining_links = verify_links(
        _build_unresolved_groups(buckets, candidates, roots), among_outsiders=True
    )
    roots = find_connected_components(remaining_links.union(roots)).toDF("id", "root")
    return join_lookup(
        sketches.select("id", "n_shingles"), roots, ["id"], "left"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the lowest-id row of each near-duplicate group unchanged, breaking ties by min text."""
    components = find_near_duplicates(docs, shingle_words, min_percent).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = components.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )

    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = join_lookup(rows, duplicate_ids, ["doc_id"], "anti")
    duplicates_by_id = join_lookup(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "semi"
    ).groupBy("doc_id")
    deduplicated_rows = duplicates_by_id.agg(
        min_by("row", text_bytes("row.text")).alias("row")
    )
    return unique_rows.union(deduplicated_rows).select("row.*")


def _compute_sketches(
    texts: DataFrame, width: int, scheme: CirculantMinHash
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict[str, pa.Array]:
        shingle_sets = hash_shingles(batch, width)
        band_keys = scheme.band_keys(
            np.stack([scheme.signature(hashes) for hashes in shingle_sets])
        )
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
            ),
            "bands": ragged.to_list_array(
                band_keys.ravel(), np.arange(len(shingle_sets) + 1) * scheme.n_bands
            ),
        }

    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    return with_text_results(texts, "text", sketch_batch, schema).drop("text")


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return documents whose shingle set is identical to that of a lower-id ``original``."""
    digests = sketches.select("id", "digest")
    agg_exprs = ["min(id) AS original", "max(id) AS last"]
    duplicate_groups = with_group_totals(
        digests, "digest", "id", agg_exprs, "original < last"
    )
    return duplicate_groups.filter("id > original").select("id", "digest", "original")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets with the bucket's min id (``first``) and ``size``."""
    members = sketches.select("id", explode("bands").alias("bucket"))
    agg_exprs = ["min(id) AS first", "max(id) AS last", "count(*) AS size"]
    return with_group_totals(members, "bucket", "id", agg_exprs, "first < last").drop(
        "last"
    )


def _select_leaders(buckets: DataFrame) -> DataFrame:
    """Select each candidate's most likely lower-id match as its ``leader``, defaulting to itself.

    ``crowd`` is the lowest id across the candidate's large buckets.
    """
    return buckets.groupBy("id").agg(
        coalesce(mode(nullif("first", "id"), deterministic=True), "id").alias("leader"),
        F.min(when(col("size") >= _LARGE_BUCKET_THRESHOLD, col("first"))).alias(
            "crowd"
        ),
    )


def _group_by_leader(candidates: DataFrame) -> DataFrame:
    """Group each leader with the candidates assigned to it."""
    group_expr = "explode(array_distinct(array(leader, id))) AS group"
    return candidates.selectExpr(group_expr, "id", "id AS component", "text")


def _build_unresolved_groups(
    buckets: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Assign each bucket that spans multiple components to a single comparison group.

    Buckets with the same lowest id, or large buckets with the same ``crowd``, are merged to avoid
    comparing a pair once per band.
    """
    candidate_roots = (
        candidates.select("id", "crowd").distinct().join(roots, "id", "left")
    )
    components = candidate_roots.selectExpr(
        "id", "crowd", "coalesce(root, id) AS component"
    )
    agg_exprs = [
        "min(component) < max(component) AS is_open",
        f"min(if(size >= {_LARGE_BUCKET_THRESHOLD}, crowd, first)) AS group",
    ]
    bucket_members = join_lookup(buckets, components, ["id"])
    unresolved = with_group_totals(bucket_members, "bucket", "id", agg_exprs, "is_open")
    group_members = unresolved.select("group", "id", "component").distinct()
    return materialize(group_members.join(candidates.select("id", "text"), "id"))
