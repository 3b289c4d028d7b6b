"""Naive reference implementation of a Merkle manifest that holds every level in memory."""

from hashlib import sha256
from itertools import batched, groupby

Proof = list[tuple[list[str], list[str]]]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_proof(node: str, proof: Proof) -> str:
    for left, right in proof:
        node = digest(*left, node, *right)
    return node


def build_tree(nodes: list[str], arity: int) -> tuple[str, list[Proof]]:
    """Build a Merkle tree and return its root hash and the inclusion proof for each leaf."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [list(group) for group in batched(nodes, arity)]
    root, parent_proofs = build_tree([digest(*group) for group in groups], arity)
    return root, [
        [(group[:i], group[i + 1 :]), *path]
        for group, path in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def manifest(rows: list[tuple], arity: int) -> tuple[str, list[tuple]]:
    """Return the root hash and (ID, leaf, subroot, proof) for each row. Rows must start with their ID and source."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            hash_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    ]
    subtrees = [
        build_tree(list(map(hash_leaf, group)), arity) for group in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], arity)
    return root, [
        (row[0], hash_leaf(row), subroot, proof + path)
        for group, (subroot, proofs), path in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
