from spindlewatch.cli import main

main()
