"""A SHA-256 Merkle tree that caches each parent's hash state (midstate) before every child.

Digests are lowercase hex strings, so each fills exactly one SHA-256 block. To recompute the root
after replacing a child, hashing resumes from that child's midstate with the new digest and its
right siblings. Left siblings are never rehashed.
"""

from collections.abc import Sequence
from hashlib import sha256
from typing import Any, NamedTuple

DIGEST_LENGTH = 64


class ProofSlot(NamedTuple):
    """One proof step: a child's index (``place``), concatenated ``siblings`` and preceding ``midstate``."""

    place: int
    siblings: bytes
    midstate: Any


# The proof steps from a node up to the root.
Path = tuple[ProofSlot, ...]


def restore_path(child_indices: Sequence[int], siblings: Sequence[str]) -> Path:
    """Rebuild a path from a stored proof. Midstates are not serializable, so they are recomputed."""
    steps = list(zip(child_indices, map(str.encode, siblings), strict=True))
    for index, sibling_bytes in steps:
        sibling_count, remainder = divmod(len(sibling_bytes), DIGEST_LENGTH)
        if remainder or not 0 <= index <= sibling_count:
            raise ValueError("a slot must lie among whole sibling digests")
    return tuple(
        ProofSlot(index, sibling_bytes, sha256(sibling_bytes[: index * DIGEST_LENGTH]))
        for index, sibling_bytes in steps
    )


def build_tree(
    digests: Sequence[bytes], arity: int, min_levels: int
) -> tuple[bytes, list[list[ProofSlot]]]:
    """Hash chunks of ``arity`` nodes until one node remains, building at least ``min_levels`` levels.

    Returns the root digest and the proof slots of each level, ordered bottom-up.
    """
    levels: list[list[ProofSlot]] = []
    while len(digests) > 1 or len(levels) < min_levels:
        parents, slots = [], []
        for start in range(0, len(digests), arity):
            children = digests[start : start + arity]
            hasher = sha256()
            for index, child in enumerate(children):
                slots.append(
                    ProofSlot(
                        index,
                        b"".join([*children[:index], *children[index + 1 :]]),
                        hasher.copy(),
                    )
                )
                hasher.update(child)
            parents.append(hasher.hexdigest().encode())
        digests = parents
        levels.append(slots)
    return digests[0], levels


def build_proof_paths(
    levels: Sequence[Sequence[ProofSlot]], arity: int, root_path: Path
) -> list[Path]:
    """Return the proof path of every leaf in a subtree, given the path of the subtree's root."""
    paths = [root_path]
    for slots in reversed(levels):
        paths = [(slot, *paths[index // arity]) for index, slot in enumerate(slots)]
    return paths


def fold(digest: bytes, path: Path) -> str:
    """Recompute the root with ``digest`` in place of the node at the start of ``path``."""
    for index, siblings, midstate in path:
        hasher = midstate.copy()
        hasher.update(digest + siblings[index * DIGEST_LENGTH :])
        digest = hasher.hexdigest().encode()
    return digest.decode()
