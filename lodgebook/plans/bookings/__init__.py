"""The booking calendar: conflicts, occupancy and reassignment."""
