from vigilake.cli import main

raise SystemExit(main())
