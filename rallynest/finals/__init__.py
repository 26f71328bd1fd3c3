"""The finals circuit: eight-player events in which every win earns points."""
