"""Event-sequence rules written as patterns, and matches that take turns.

A rule spells a run of successive events by their types: ``x`` is an event of
type x, ``[^x]`` one of any other type, and parts in brackets or single events
may be followed by ``?``, ``*``, ``+``, ``{n}``, ``{n,}`` or ``{n,m}``.  So
``(B{2,} C?){2,} A`` is two or more rounds of failures, each perhaps with a C
behind it, and an A at the end.  Blanks mean nothing.

Each rule becomes a table of states.  All events of a time bucket start a match
at once and move through the table together, so a key with very many events
spreads over its buckets.  ``take_turns`` then chooses matches that do not
overlap: inside a bucket every match points to the one that would be taken next,
pointers are doubled until they reach the bucket's end, and only where a
bucket's last match ends is handed from one bucket to the next.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import duration_us
from eventide.session import ship_package

ROWS_AT_ONCE = 50_000
BUCKET = "10 minutes"
_TOKENS = re.compile(r"\[\^(.)\]|\{(\d+)(,?)(\d*)\}|(.)")


class SequenceRule:
    """A rule's table: ``table[state, letter]`` is the next state or -1, ``accepts[state]`` marks whole matches.

    The letters are the types that the rule names; all others share the last column.
    """

    def __init__(self, pattern: str):
        tokens = list(_TOKENS.finditer(re.sub(r"\s", "", pattern)))
        self.letters = sorted({t[1] or t[5] for t in tokens if t[1] or t[5] and t[5] not in "()?*+"})
        self._free: list[set[int]] = []  # states reached without an event
        self._moves: list[dict[int, set[int]]] = []
        end, rest = self._sequence(tokens, self._state())
        if rest:
            raise ValueError(f"unexpected {rest[0][0]!r} in {pattern!r}")
        first = self._closed({0})
        names, waiting, rows = {first: 0}, [first], []
        for states in waiting:  # grows while it is read
            row = []
            for letter in range(len(self.letters) + 1):
                after = self._closed({t for s in states for t in self._moves[s].get(letter, ())})
                if after and after not in names:
                    names[after] = len(names)
                    waiting.append(after)
                row.append(names[after] if after else -1)
            rows.append(row)
        self.table, self.accepts = np.array(rows), np.array([end in states for states in waiting])

    def _state(self) -> int:
        self._free.append(set())
        self._moves.append({})
        return len(self._free) - 1

    def _closed(self, states: set[int]) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            new = self._free[waiting.pop()] - found
            found |= new
            waiting += new
        return frozenset(found)

    def _sequence(self, tokens: list[re.Match], at: int) -> tuple[int, list[re.Match]]:
        while tokens and tokens[0][0] != ")":
            part, tokens = self._part(tokens)
            least, most = 1, 1
            if tokens and (tokens[0][0] in ("?", "*", "+") or tokens[0][2]):
                low, comma, high = tokens[0].group(2, 3, 4)
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(
                    tokens[0][0], (int(low or 0), int(high) if high else None if comma else int(low or 0)))
                tokens = tokens[1:]
            for _ in range(least):
                at = part(at)
            if most is None:
                loop = self._state()
                self._free[at].add(loop)
                self._free[part(loop)].add(loop)
                at = loop
            else:
                ends = [at]
                for _ in range(most - least):
                    ends.append(part(ends[-1]))
                at = self._state()
                for end in ends:
                    self._free[end].add(at)
        return at, tokens

    def _part(self, tokens: list[re.Match]) -> tuple[Callable[[int], int], list[re.Match]]:
        """A function that adds one event or bracket behind a state, and the tokens after it."""
        token, rest = tokens[0], tokens[1:]
        if token[0] == "(":
            depth, size = 1, 0
            while depth:
                if size == len(rest):
                    raise ValueError("a bracket is not closed")
                depth += {"(": 1, ")": -1}.get(rest[size][0], 0)
                size += 1
            return lambda at: self._sequence(rest[:size - 1], at)[0], rest[size:]
        if token[0] in ("?", "*", "+") or token[2]:
            raise ValueError(f"nothing before {token[0]!r}")
        own = self.letters.index(token[1] or token[5])
        letters = [i for i in range(len(self.letters) + 1) if (i == own) != bool(token[1])]

        def one(at: int) -> int:
            end = self._state()
            for letter in letters:
                self._moves[at].setdefault(letter, set()).add(end)
            return end

        return one, rest


def _in_chunks(rows: DataFrame, by: list[str], work: Callable[[pa.Table], pa.Table], schema: str, size: int | None = None) -> DataFrame:
    """Apply ``work`` to tables of bounded size, rows that agree on ``by`` always together."""
    chunks = (rows.count() if size is None else size) // ROWS_AT_ONCE + 1
    return rows.groupBy(F.pmod(F.xxhash64(*by), F.lit(chunks)).alias("_chunk")).applyInArrow(work, schema)


def _numbers(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows.column(n).to_numpy() for n in names]


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, list]:
    coded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def longest_matches(events: DataFrame, rules: dict[str, str], key: str, time: str, tie: str, kind: str, within: str = "60 seconds",
                    bucket: str = BUCKET) -> DataFrame:
    """For each rule and event the longest match that starts there and ends under ``within`` later.

    A key's events are ordered by ``time`` and ``tie`` (a unique number).  Columns
    ``rule``, the key, ``start_us``, ``start``, ``end_us`` and ``end`` (times in
    microseconds and ties of the first and last event) and ``events``, their number.
    """
    ship_package(events.sparkSession)
    width, limit, tables = duration_us(bucket), duration_us(within), {name: SequenceRule(p) for name, p in rules.items()}
    if limit > width:
        raise ValueError("a bucket must be at least as long as a match")
    us = F.unix_micros(time)
    own = F.floor(us / width)
    # A match may end in the next bucket, so that one's first events are there twice.
    rows = events.select(F.col(key).alias("key"), us.alias("us"), F.col(tie).cast("long").alias("tie"), F.col(kind).alias("kind"),
                         F.explode(F.when(us - own * width < limit, F.array(own, own - 1)).otherwise(F.array(own))).alias("bucket"))
    key_type = rows.schema["key"].dataType.simpleString()

    def matched(rows: pa.Table) -> pa.Table:
        keys, names = _codes(rows.column("key"))
        us, tie, part = _numbers(rows, "us", "tie", "bucket")
        order = np.lexsort((tie, us, part, keys))
        keys, us, tie, part = keys[order], us[order], tie[order], part[order]
        kinds, types = _codes(rows.column("kind"))
        run = np.cumsum(np.append(True, (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])))
        found = []
        for rule, spelled in tables.items():
            place = {letter: i for i, letter in enumerate(spelled.letters)}
            letter = np.array([place.get(t, len(place)) for t in types])[kinds][order]
            start = at = np.flatnonzero(us // width == part)
            state, last = np.zeros(len(start), np.int64), np.full(len(us), -1)
            while len(start):
                state = spelled.table[state, letter[at]]
                whole = (state >= 0) & spelled.accepts[state]
                last[start[whole]] = at[whole]
                after = np.minimum(at + 1, len(us) - 1)
                on = (state >= 0) & (after > at) & (run[after] == run[at]) & (us[after] - us[start] < limit)
                start, at, state = start[on], after[on], state[on]
            first = np.flatnonzero(last >= 0)
            last = last[first]
            found.append(pa.table({"rule": pa.array([rule] * len(first), pa.string()), "key": rows.column("key").take(pa.array(order[first])),
                                   "start_us": us[first], "start": tie[first], "end_us": us[last], "end": tie[last], "events": last - first + 1}))
        return pa.concat_tables(found)

    schema = f"rule string, key {key_type}, start_us long, start long, end_us long, end long, events long"
    return _in_chunks(rows, ["key", "bucket"], matched, schema, events.count()).withColumnRenamed("key", key)


def _next_matches(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the matches by series, bucket and start; each one's group; and the next match that begins after it, or itself."""
    series, _ = _codes(rows.column("series"))
    part, start_us, start, end_us, end = _numbers(rows, "bucket", "start_us", "start", "end_us", "end")
    order = np.lexsort((start, start_us, part, series))
    series, part = series[order], part[order]
    group = np.cumsum(np.append(True, (series[1:] != series[:-1]) | (part[1:] != part[:-1]))) - 1
    n = len(order)
    # Starts and ends in one order; an end comes after the start of the same event.
    both = np.lexsort((np.repeat([0, 1], n), np.concatenate((start[order], end[order])), np.concatenate((start_us[order], end_us[order])), np.tile(group, 2)))
    begun = np.cumsum(both < n)
    after = np.empty(n, np.int64)
    after[both[both >= n] - n] = begun[both >= n]
    inside = after < n
    inside[inside] = group[after[inside]] == group[inside]
    return order, group, np.where(inside, after, np.arange(n))


def take_turns(matches: DataFrame, by: list[str], within: str = "60 seconds", bucket: str = BUCKET) -> DataFrame:
    """The matches taken when each series (``by``) takes its earliest match, then the earliest that begins after that one's end, and so on.

    ``matches`` has at most one match for each start, in the columns of
    ``longest_matches``; none lasts ``within`` or longer.  With another event's
    time and tie as ``end_us`` and ``end`` the search goes on behind that event,
    which gives the other rules for skipping ahead.
    """
    width, limit = duration_us(bucket), duration_us(within)
    # As JSON, so that a series can be of any columns.
    series: Column = F.to_json(F.struct(*by), {"ignoreNullFields": "false"})
    matches = matches.withColumn("series", series).withColumn("bucket", F.floor(F.col("start_us") / width)).checkpoint()

    def summed_up(rows: pa.Table) -> pa.Table:
        """Where the last match taken in a bucket ends, by the first start that is free; starts in a row with the same answer are one."""
        order, group, after = _next_matches(rows)
        while (after[after] != after).any():
            after = after[after]
        rows = rows.take(pa.array(order))
        start_us, part = _numbers(rows, "start_us", "bucket")
        final = np.append((after[1:] != after[:-1]) | (group[1:] != group[:-1]), True)
        at = np.flatnonzero(final)
        # Earlier buckets end less than ``within`` after this one begins: one answer beyond that is enough.
        far = start_us[at] - part[at] * width >= limit
        again = np.append(False, far[:-1] & (group[at[1:]] == group[at[:-1]]))
        at = at[~again]
        exits = rows.select(["end_us", "end"]).take(pa.array(after[at])).rename_columns(["exit_us", "exit"])
        out = rows.select(["series", "bucket", "start_us", "start"]).take(pa.array(at))
        return out.append_column("exit_us", exits.column(0)).append_column("exit", exits.column(1))

    summary = _in_chunks(matches.select("series", "bucket", "start_us", "start", "end_us", "end"), ["series", "bucket"], summed_up,
                         "series string, bucket long, start_us long, start long, exit_us long, exit long").checkpoint()

    def handed_on(rows: pa.Table) -> pa.Table:
        """The end of the last match taken before each bucket."""
        rows = rows.sort_by([(c, "ascending") for c in ("series", "bucket", "start_us", "start")])
        out, place, taken, free = [], None, False, (-(1 << 62), 0)
        for own, part, us, tie, exit_us, end in zip(*[c.to_pylist() for c in rows.columns]):
            if (own, part) != place:
                if place is None or own != place[0]:
                    free = (-(1 << 62), 0)
                place, taken = (own, part), False
                out.append((own, part, *free))
            if not taken and (us, tie) > free:
                free, taken = (exit_us, end), True
        names = ["series", "bucket", "free_us", "free"]
        return pa.table({n: pa.array([r[i] for r in out], pa.string() if i == 0 else pa.int64()) for i, n in enumerate(names)})

    free = _in_chunks(summary, ["series"], handed_on, "series string, bucket long, free_us long, free long")

    def taken(rows: pa.Table) -> pa.Table:
        order, group, after = _next_matches(rows)
        start_us, start, free_us, free = (c[order] for c in _numbers(rows, "start_us", "start", "free_us", "free"))
        open_to = np.flatnonzero((start_us > free_us) | ((start_us == free_us) & (start > free)))
        chosen = np.zeros(len(order), bool)
        chosen[open_to[np.unique(group[open_to], return_index=True)[1]]] = True
        while True:  # matches 1, 2, 4 ... turns after those already found
            chosen[after[chosen]] = True
            if (after[after] == after).all():
                break
            after = after[after]
        return rows.take(pa.array(np.sort(order[chosen])))

    joined = matches.join(free, ["series", "bucket"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema)
    return _in_chunks(joined, ["series", "bucket"], taken, schema).drop("series", "bucket", "free_us", "free")
