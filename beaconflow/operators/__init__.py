"""DataFrame-in, DataFrame-out transforms: parsing, classification and projection,
the IP range join, field specs, consumer positions, records and devices."""
