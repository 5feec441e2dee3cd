"""Pipeline jobs. Each takes paths, chains operators, writes its outputs and returns them read back from storage."""
