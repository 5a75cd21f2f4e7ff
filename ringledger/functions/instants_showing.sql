list_filter(
    [timezone('America/Chicago', $1) + to_hours(shift) FOR shift IN [-1, 0, 1]],
    lambda instant: timezone('America/Chicago', instant) = $1)
