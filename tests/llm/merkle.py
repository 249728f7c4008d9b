"""Reference Merkle tree implementation for verifying the manifest."""

import hashlib
from itertools import groupby

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return sha256_hex(
        *[
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        ]
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append((nodes[start:position], nodes[position + 1 : start + arity]))
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_expected_manifest(rows: list[dict], arity: int = 3) -> list[tuple]:
    """Return a (row, leaf, proof, subroot, root) tuple for each row."""

    def sort_key(row: dict) -> tuple:
        source_key = row["source"] is not None, (row["source"] or "").encode()
        return source_key, row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), arity) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, leaf_of(row), proof + subroot_proof, subroot, root)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
