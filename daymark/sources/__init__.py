"""Input schemas, and decoders that turn raw payloads into one row per sample."""
