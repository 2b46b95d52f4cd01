"""Column names, protocol constants and shared column expressions for rig readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNELS = ["force_n", "feed_mm_s", "temp1_c", "temp2_c"]
SAMPLE_COLUMNS = ["t_s", *CHANNELS, "marker"]
# Manually assigned run labels, and the grouping columns used by most studies.
LABEL_COLUMNS = ["specimen", "drill_mode"]
SETUP_COLUMNS = [*LABEL_COLUMNS, "drill_mm", "set_feed_mm_s"]

# Rig-defined constants: the marker logged at breakthrough, the force threshold for contact with
# the specimen, and the controller's setpoint under force regulation.
BREAKTHROUGH_MARKER = "False Signal Received"
CONTACT_THRESHOLD_N = 0.5
SETPOINT_N = 40.0

# Device protocol: the two control codes, the feed packet size, and the index and scale of the
# axial component in a raw X, Y, Z force reading.
ON_CODE = b"\x01\x00"
OFF_CODE = b"\x00\x00"
PACKET_BYTES = 4
Z_AXIS = 2
COUNTS_PER_NEWTON = 1_000_000

# Bone is permanently damaged at or above this temperature.
OVERHEAT_THRESHOLD_C = 47.0


def decode_big_endian_float(payload: Column) -> Column:
    """Decode a 32-bit IEEE 754 float exactly; return null for other lengths, NaN and infinity."""
    bits = F.conv(F.hex(payload), 16, 10).cast("long")
    sign = F.when(F.shiftright(bits, 31) == 1, -1.0).otherwise(1.0)
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    fraction = bits.bitwiseAND(0x7FFFFF)
    subnormal = fraction * 2.0**-149
    normal = (fraction + 2**23) * F.pow(2.0, exponent - 150)
    magnitude = F.when(exponent == 0, subnormal).when(exponent < 0xFF, normal)
    return F.when(F.length(payload) == PACKET_BYTES, sign * magnitude)


def count_distinct_if(seq_col: str, condition: Column | None = None) -> Column:
    """Return a bitmap aggregate counting distinct ``seq_col`` values where ``condition`` holds.

    This counts numbered rows without shuffling them for deduplication. Group by
    ``shiftright(seq_col, 6)`` in addition to the usual keys, then sum the per-bucket counts. Up to
    64 consecutive rows are combined into one bitmask on the map side.
    """
    offset = F.col(seq_col).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    mask = bit if condition is None else F.when(condition, bit).otherwise(0)
    return F.bit_count(F.bit_or(mask))
