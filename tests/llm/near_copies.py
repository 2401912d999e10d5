"""Made-up texts with near copies, and their groups by brute force."""

import random
import re


def brute(rows, percent, size):
    """Size of each shingle set and the smallest id reachable over similar pairs."""
    sets = {}
    for i, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[p:p + size]) for p in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def texts(seed):
    """Families of near copies of many lengths, copies in other case, empty texts and one long repetition."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(3))
    rows = []
    for n in (1, 2, 4, 9, 11, 12, 14, 22, 30, 45, 60, 110, 400):
        for _ in range(3):
            base = [word() for _ in range(n)]
            for _ in range(rng.choice([1, 2, 14])):
                own = list(base)
                for _ in range(rng.randrange(1 + n // 25 + (n > 8))):
                    if rng.random() < 0.5:
                        own[rng.randrange(len(own))] = word()
                    else:
                        own.append(word())
                rows.append((len(rows) * 7 % 1009, " ".join(own).upper() if rng.random() < 0.2 else " ".join(own)))
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (2003, rows[5][1]), (2004, "x " * 9000)]


def star(seed, members, n=120):
    """Copies of one text with one to eight changed words each: some similar to the text only, some to nothing."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(n)]
    rows = []
    for i in range(members):
        own = list(base)
        for _ in range(rng.randrange(1, 9)):
            own[rng.randrange(n)] = f"own{rng.randrange(100_000)}"
        rows.append((i + 10, " ".join(own)))
    return rows
