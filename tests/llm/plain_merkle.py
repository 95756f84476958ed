"""Sort-based, pure-Python reference Merkle manifest. Each row starts with its ID and source."""

from collections import defaultdict
from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def compute_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node = digest(left, node, right)
    return node


def build_root_and_proofs(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    leaf_proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, index in zip(leaf_proofs, indices):
            siblings, offset = groups[index // arity], index % arity
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, indices = [digest(*siblings) for siblings in groups], [
            index // arity for index in indices
        ]
    return nodes[0], leaf_proofs


def proofs(rows: list[tuple], arity: int = 16) -> list[tuple]:
    """Return each row with its leaf hash, source subroot, root and inclusion proof."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    ):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_root_and_proofs([hash_leaf(row) for row in by_source[name]], arity)
        for name in sources
    ]
    root, subroot_proofs = build_root_and_proofs(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, hash_leaf(row), subroot, root, leaf_proof + subroot_proof)
        for name, (subroot, leaf_proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, leaf_proof in zip(by_source[name], leaf_proofs)
    ]
