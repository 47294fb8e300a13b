"""Best-fit bin packing, with a segment tree over the remaining capacities (Ding et al., 2024)."""


class BestFitPacker:
    """Assigns each item to the fullest bin that can hold it, in O(log capacity) time.

    Leaf r of the tree holds r if any bin has exactly r free space, and 0 otherwise. Each internal node holds the
    maximum of its children, so the best fit is found by descending left whenever the left child is large enough.
    """

    def __init__(self, capacity: int):
        self.bins = 0
        self._capacity = capacity
        self._first_leaf = 2 ** capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of the given size and return its bin index and its offset within that bin."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"an item must have a size from 1 to {self._capacity}, not {size}"
            )
        if self._tree[1] >= size:
            free_space = self._tightest_room(size)
            bin_index = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_index = self._capacity, self.bins
            self.bins += 1
        if free_space > size:
            self._bins_by_room[free_space - size].append(bin_index)
            self._refresh(free_space - size)
        return bin_index, self._capacity - free_space

    def _tightest_room(self, size: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= size else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        tree[node] = free_space if self._bins_by_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
