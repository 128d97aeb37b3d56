"""Table operators: cleaning, keys, star modelling, profiling, sketches."""
