"""Records of large CSV files, read in splits although quoted values may hold newlines.

A split can begin inside a quoted value. So a first pass finds how each split ends, for either way it
may begin; the splits of a file in turn then give the true beginnings, and a second pass joins lines to
records. A record belongs to the split it begins in.
"""

import re
from collections.abc import Iterable, Iterator

from pyspark import RDD
from pyspark.sql import SparkSession

#: The rest of a quoted value with its closing quote; doubled quotes belong to the value.
REST_OF_VALUE = re.compile(r'(?:[^"]|"")*+"')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is open after `line`, given whether one was open before it; only a field's first character opens one."""
    at = 0
    while True:
        if not inside:
            if at == 0 and line.startswith('"'):
                at = 1
            elif (comma := line.find(',"', at)) >= 0:
                at = comma + 2
            else:
                return False
        if not (rest := REST_OF_VALUE.match(line, at)):
            return True
        at, inside = rest.end(), False


def _split_ends(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[int, str | None, list[bool]]]:
    """The split's number, the line ending if it begins a file, and whether it ends inside a value if it began
    outside or inside one. Splits without lines give nothing."""
    first, ends = None, [False, True]
    for offset, line in lines:
        first = first or (offset, line)
        if '"' in line:
            ends = [ends_inside(line, inside) for inside in ends]
    if first:
        offset, line = first
        ending = "\n" if "\r" not in line else "\r\n" if line.index("\r") == len(line) - 1 else "\r"
        yield part, ending if offset == 0 else None, ends


def _begun_before(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The first lines of a split that begins inside a value, as far as they belong to that record, and whether it ends here."""
    held = []
    for _, line in lines:
        held.append(line)
        if not ends_inside(line, True):
            yield held, True
            return
    yield held, False


def large_file_records(spark: SparkSession, files: list[str], split_bytes: int) -> RDD | None:
    """Every record after the header of each of `files`, as text, read by tasks of about `split_bytes` each.

    None if a file's lines end in CR alone, as such files are not split. Through the driver go one small row
    a split and the ends of records that cross splits.
    """
    paths = ",".join(re.sub(r"([\\,])", r"\\\1", file) for file in files)
    lines = spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"mapreduce.input.fileinputformat.inputdir": paths, "textinputformat.record.delimiter": "\n",
              "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)},
    )
    splits, inside, crlf = {}, False, False
    for part, ending, ends in lines.mapPartitionsWithIndex(_split_ends).collect():
        if ending == "\r":
            return None
        if ending:
            inside, crlf = False, ending == "\r\n"
        splits[part] = (bool(ending), inside, crlf)
        inside = ends[inside]
    crossed = [part for part, (_, began_inside, _) in splits.items() if began_inside]
    rests = dict(zip(crossed, spark.sparkContext.runJob(lines, _begun_before, crossed), strict=True)) if crossed else {}
    following, after = {}, []
    for part in reversed(splits):
        following[part] = after
        held, ended = rests.get(part, ([], True))
        after = held if ended else held + after

    def records(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[str]:
        if part not in splits:
            return
        is_header, before, crlf = splits[part]

        def whole(record: list[str]) -> str:
            """The record's text; where lines end in CR LF, those in quoted values become LF, as in files read whole."""
            return "\n".join(line.removesuffix("\r") if crlf else line for line in record)

        held, inside = [], before
        for _, line in lines:
            inside = ends_inside(line, inside) if '"' in line else inside
            if before:  # counted to the split where the record begins
                before = inside
                continue
            held.append(line)
            if not inside:
                record, held = whole(held), []
                if record and not is_header:
                    yield record
                is_header = is_header and not record
        if held and not is_header:
            yield whole(held + following[part])

    return lines.mapPartitionsWithIndex(records)
