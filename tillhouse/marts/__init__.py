"""The nineteen reporting data marts, grouped into six subject areas."""

ALL_MARTS = ()
