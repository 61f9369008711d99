"""Line-oriented user script: name<TAB>date in, name<TAB>date<TAB>quarter out.

The quarter of a valid YYYY-MM-DD date is written like 1988Q3; anything else
(null, empty, other forms) gives \\N, the null marker of the transform.
"""

import datetime
import re
import sys

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def quarter(text: str) -> str:
    m = ISO.match(text)
    if not m:
        return "\\N"
    try:
        d = datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return "\\N"
    return f"{d.year}Q{(d.month + 2) // 3}"


for line in sys.stdin:
    parts = line.rstrip("\n").split("\t")
    name = parts[0]
    date = parts[1] if len(parts) > 1 else "\\N"
    sys.stdout.write(f"{name}\t{date}\t{quarter(date)}\n")
