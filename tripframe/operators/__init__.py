"""DataFrame-to-DataFrame operators over pings, segments, trips and regions."""
