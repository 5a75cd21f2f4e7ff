timezone('America/Chicago', $1)
