"""Read-only views, profiles and audits over the sources and the published network."""
