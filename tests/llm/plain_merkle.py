"""Reference implementation of the Merkle manifest: sort the rows, then hash level by level."""

from __future__ import annotations

import hashlib
import itertools

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    texts = (None if row[name] is None else str(row[name]) for name in FIELDS)
    return sha256_hex(
        *("-" if text is None else f"{len(text.encode())}:{text}" for text in texts)
    )


def compute_root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = sha256_hex(step["left"], node_hash, step["right"])
    return node_hash


def _build_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    proofs, stride = [[] for _ in nodes], 1
    while len(nodes) > 1:
        batches = list(itertools.batched(nodes, fanout))
        for position, proof in enumerate(proofs):
            parent, offset = divmod(position // stride, fanout)
            proof.append(
                {
                    "left": "".join(batches[parent][:offset]),
                    "right": "".join(batches[parent][offset + 1 :]),
                }
            )
        nodes, stride = [sha256_hex(*batch) for batch in batches], stride * fanout
    return nodes[0], proofs


def reference_proofs(rows: list[dict], fanout: int = 3) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )

    sorted_rows = sorted(sorted(rows, key=leaf_of), key=sort_key)
    groups = [
        list(group)
        for _, group in itertools.groupby(sorted_rows, lambda row: row["source"])
    ]
    subtrees = [_build_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        {
            "doc_id": row["doc_id"],
            "group": row["source"],
            "position": position,
            "leaf": leaf_of(row),
            "subroot": subroot,
            "root": root,
            "proof": proofs[position] + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]
