"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share an index key are compared by signature. This finds every pair within the scheme's radius
   and merges them into candidate groups. Dense clusters of near duplicates are detected first, using a few
   keys, and each is indexed as a single node.
3. Only the members of candidate groups are shingled again. Within a group, close pairs are verified against
   their full shingle sets, and the verified edges form the connected components.

Neither matching step caps bucket sizes or enumerates all pairs in a bucket; see :mod:`larder.llm.linking`.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import from_binary, to_binary
from larder.llm.corpus import join_annotations, text_hash, select_id_and_text
from larder.llm.linking import (
    find_dense_clusters,
    find_edges_with_clusters,
    find_spanning_edges,
)
from larder.llm.minhash import SignatureScheme, compute_shingle_sets
from larder.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Buckets,
    pack_for_matching,
    find_duplicate_records,
)
from larder.llm.tasks import Batches, map_batches, map_text_chunks
from larder.llm.workspace import Workspace, lean_jobs, materialize_result
from larder.operators.components import connected_components

_SIGNATURE_BATCH_SIZE = 4096
# Sampling one key from each of this many signature chunks finds nearly all members of a dense cluster.
_DENSE_CLUSTER_CHUNKS = 12


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``. There are
    no false positives. A pair exactly at the threshold is missed with probability at most ``miss_rate``, and
    more similar pairs far less often. ``component_id`` is the smallest document id in the component, and rows
    with that id are marked ``kept``.

    A text that is null or has no words is never linked. Duplicate rows get identical results. A null id is
    linked like any other, but is used as the component id only if the component has no non-null id. Empty
    input returns no rows.
    """
    scheme = SignatureScheme.for_similarity(similarity, miss_rate)
    texts = select_id_and_text(docs)
    with Workspace() as workspace, lean_jobs(docs.sparkSession):
        schema = "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
        hashed = texts.withColumn("text_hash", text_hash(texts))
        sketches = workspace.save(
            map_text_chunks(
                hashed, partial(_sketch_batch, scheme, shingle_words), schema
            )
        )
        nodes = workspace.save(_deduplicate_shingle_sets(sketches))
        candidates = workspace.save(_group_candidates(nodes, scheme, workspace))
        node_texts = join_annotations(texts, candidates, "inner").select("node", "text")
        payloads = map_text_chunks(
            node_texts,
            partial(_build_payloads, scheme, shingle_words),
            "node long, payload binary",
        )
        edges = find_spanning_edges(
            candidates.select("group", "node", "priority"),
            workspace.save(payloads.dropDuplicates(["node"])),
            partial(_make_jaccard_predicate, scheme, Fraction(str(similarity))),
            workspace,
        )
        return materialize_result(
            _assign_component_ids(
                sketches, nodes, workspace.save(connected_components(edges))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Duplicate rows are kept once."""
    components = find_near_duplicate_components(docs, shingle_words, similarity)
    kept_counts = materialize_result(
        components.where("kept").groupBy("doc_id", "text_hash").count()
    )
    unique_keys = kept_counts.where(F.col("count") == 1)
    duplicate_keys = kept_counts.where(F.col("count") > 1)
    unique_docs = join_annotations(docs, unique_keys, "left_semi")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_annotations(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _sketch_batch(
    scheme: SignatureScheme, shingle_words: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, bounds = compute_shingle_sets(chunk["text"], shingle_words)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": np.diff(bounds),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ],
            "signature": to_binary(
                scheme.signatures(shingles, bounds), np.arange(len(bounds))
            ),
        }
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, represented by the document with the smallest id.

    The most frequent set gets priority because it is the most likely to match the rest of its group.
    """
    representative = F.min(F.struct("doc_id", "text_hash", "signature")).alias(
        "example"
    )
    sets = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
    )
    priority = F.struct(
        (-F.col("copies")).alias("rarity"), F.col("example.doc_id")
    ).alias("priority")
    return sets.select(
        F.monotonically_increasing_id().alias("node"), "digest", "example.*", priority
    )


def _group_candidates(
    nodes: DataFrame, scheme: SignatureScheme, workspace: Workspace
) -> DataFrame:
    """Return the nodes with a neighbour within the Hamming radius, with their connected component as ``group``."""
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    make_predicate = partial(_make_hamming_predicate, scheme)
    all_positions = np.arange(scheme.symbols)
    sample_positions = all_positions[:: scheme.chunk_length][:_DENSE_CLUSTER_CHUNKS]
    clusters = find_dense_clusters(
        workspace.save(_find_colliding_keys(signatures, scheme, sample_positions)),
        signatures,
        make_predicate,
        workspace,
    )
    index_input = signatures
    if not clusters.isEmpty():
        index_input = signatures.join(clusters.hint("shuffle_hash"), "node", "left")
        index_input = workspace.save(
            index_input.select(F.coalesce("crowd", "node").alias("node"), "payload")
        )
    members = workspace.save(
        _find_colliding_keys(index_input, scheme, all_positions).distinct()
    )
    edges = find_edges_with_clusters(
        members, clusters, signatures, make_predicate, workspace
    )
    node_metadata = nodes.select("node", "doc_id", "text_hash", "priority")
    return node_metadata.join(
        connected_components(edges).toDF("node", "group").hint("shuffle_hash"), "node"
    )


def _find_colliding_keys(
    signatures: DataFrame, scheme: SignatureScheme, positions: np.ndarray
) -> DataFrame:
    """Return the index keys at ``positions`` that multiple signatures share, as ``group`` (the key) and ``node``."""
    buckets = Buckets.for_records(signatures.count() * len(positions))

    def emit_keys(batches: Batches) -> Batches:
        for batch in batches:
            for part in (
                pa.table(batch).sort_by("node").to_batches(_SIGNATURE_BATCH_SIZE)
            ):
                keys = scheme.keys(
                    from_binary(part["payload"])[0].reshape(-1, scheme.symbols)
                )[:, positions].ravel()
                yield pack_for_matching(
                    buckets,
                    keys,
                    keys,
                    np.repeat(part["node"].to_numpy(), len(positions)),
                )

    def find_collisions(blocks: pa.Table) -> pa.Table:
        keys, node_ids, _ = find_duplicate_records(blocks)
        collisions = pa.table({"group": keys.view(np.int64), "node": node_ids})
        return collisions.group_by(
            collisions.column_names, use_threads=False
        ).aggregate([])

    return buckets.reduce(
        map_batches(signatures, emit_keys, PACKED_BLOCK_SCHEMA),
        find_collisions,
        "group long, node long",
    )


def _build_payloads(
    scheme: SignatureScheme, shingle_words: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Serialize each node as its signature, padded to a multiple of 8 bytes, followed by its shingles."""
    shingles, bounds = compute_shingle_sets(chunk["text"], shingle_words)
    headers = np.pad(
        scheme.signatures(shingles, bounds), [(0, 0), (0, -scheme.symbols % 8)]
    )
    payloads = [
        header.tobytes() + body.tobytes()
        for header, body in zip(headers, np.split(shingles, bounds[1:-1]))
    ]
    return pa.record_batch({"node": chunk["node"], "payload": payloads})


def _make_hamming_predicate(
    scheme: SignatureScheme, payloads: pa.ChunkedArray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    data, bounds = from_binary(payloads)
    signatures = data[bounds[:-1, None] + np.arange(scheme.symbols)]
    return (
        lambda left, right: (signatures[left] != signatures[right]).sum(
            axis=1, dtype=np.uint8
        )
        <= scheme.radius
    )


def _make_jaccard_predicate(
    scheme: SignatureScheme, similarity: Fraction, payloads: pa.ChunkedArray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    within_radius, (data, bounds) = _make_hamming_predicate(
        scheme, payloads
    ), from_binary(payloads, np.uint64)
    shingle_sets = [
        payload[-(-scheme.symbols // 8) :] for payload in np.split(data, bounds[1:-1])
    ]

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        merged = np.concatenate([left_set, right_set])
        merged.sort()
        n_common = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return (
            n_common * similarity.denominator
            >= (len(merged) - n_common) * similarity.numerator
        )

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = within_radius(left, right)
        mask[mask] = [
            meets_threshold(shingle_sets[a], shingle_sets[b])
            for a, b in zip(left[mask], right[mask])
        ]
        return mask

    return is_match


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    linked_nodes = nodes.select("node", "doc_id").join(
        components.hint("shuffle_hash"), "node"
    )
    min_doc_ids = materialize_result(
        linked_nodes.groupBy("component").agg(F.min("doc_id").alias("name"))
    )
    node_labels = components.join(min_doc_ids.hint("shuffle_hash"), "component").hint(
        "shuffle_hash"
    )
    digest_labels = nodes.join(node_labels, "node", "left").select(
        "digest", F.coalesce("name", "doc_id").alias("name")
    )
    component_id = F.coalesce("name", "doc_id")
    return sketches.join(
        materialize_result(digest_labels).hint("shuffle_hash"), "digest", "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )
