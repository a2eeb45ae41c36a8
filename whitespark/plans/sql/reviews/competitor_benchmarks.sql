SELECT * FROM competitor_benchmarks
